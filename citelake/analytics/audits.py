"""Data quality audits for raw documents, publication dates, completeness and duplicates."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lower,
    posexplode,
    size,
    struct,
    trim,
    when,
    zip_with,
)

from citelake.functions import articles
from citelake.functions.dates import date_precision, utc_date
from citelake.functions.identifiers import canonical_json, content_hash, uuid5
from citelake.operators.current import current_fields, staged_date
from citelake.operators.joins import join_salted
from citelake.operators.quality import Unique
from citelake.sources.feed import BASELINE, UPDATES

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def find_hash_mismatches(raw: DataFrame) -> DataFrame:
    """Return the distinct raw records whose recomputed content hash differs from the one stored at ingestion."""
    canonical = arrow_udf(_canonicalize_json_batch, "string")("raw_data")
    hashed = raw.withColumn("actual_hash", content_hash(canonical)).drop("raw_data")
    # Filter with explode so the optimizer does not evaluate the Python UDF twice.
    mismatch = when(
        ~col("content_hash").eqNullSafe(col("actual_hash")), array("actual_hash")
    )
    return hashed.withColumn("actual_hash", explode(mismatch)).distinct()


def audit_loads(raw: DataFrame) -> DataFrame:
    """Count the records, duplicate rows and missing record indexes for each loaded file.

    ``conflicting_records`` counts records loaded with different hashes, meaning the file changed between loads.
    """
    record_stats = raw.groupBy("feed", "file_name", "record_index").agg(
        count("*").alias("copies"),
        (F.min("content_hash") != F.max("content_hash")).alias("conflicting"),
        F.min("ingestion_ts").alias("first_ts"),
        F.max("ingestion_ts").alias("last_ts"),
    )
    return record_stats.groupBy("feed", "file_name").agg(
        count("*").alias("records"),
        (F.sum("copies") - count("*")).alias("surplus_rows"),
        (F.max("record_index") + 1 - count("*")).alias("missing_records"),
        count_if("conflicting").alias("conflicting_records"),
        utc_date(F.min("first_ts")).alias("first_loaded_on"),
        utc_date(F.max("last_ts")).alias("last_loaded_on"),
    )


def profile_json_paths(raw: DataFrame) -> DataFrame:
    """Count raw documents per feed and total occurrences for each JSON path and type."""
    schema = "feed string, path string, json_type string, documents bigint, occurrences bigint"
    partial_counts = raw.select("feed", "raw_data").mapInArrow(_count_paths, schema)
    document_counts = {
        feed: F.sum(when(col("feed") == feed, col("documents")).otherwise(0))
        for feed in (BASELINE, UPDATES)
    }
    return partial_counts.groupBy("path", "json_type").agg(
        document_counts[BASELINE].alias("baseline_rows"),
        document_counts[UPDATES].alias("update_rows"),
        F.sum("occurrences").alias("occurrences"),
    )


def audit_publication_dates(changes: DataFrame) -> DataFrame:
    """Return each current article's publication year, publication date and source date precision."""
    precision = date_precision(col("pub_year"), col("pub_month"), col("pub_day"))
    return current_fields(changes, "pub_year", "pub_month", "pub_day").select(
        "source_id",
        articles.publication_year().alias("publication_year"),
        staged_date(),
        precision.alias("date_precision"),
    )


def completeness_by_year(citations: DataFrame) -> DataFrame:
    """Count articles with each field populated, and those eligible for the knowledge table, by publication year."""
    return citations.groupBy(articles.publication_year().alias("publication_year")).agg(
        count("*").alias("articles"),
        count("title").alias("with_title"),
        count("abstract_text").alias("with_abstract"),
        count("doi").alias("with_doi"),
        # Take the array size from one small nested field so the scan can prune the others.
        count_if(array_size("authors.initials") > 0).alias("with_authors"),
        count_if(array_size("mesh_terms.major_topic") > 0).alias("with_headings"),
        count_if(articles.has_language("eng")).alias("english"),
        count_if(articles.in_knowledge("eng")).alias("in_knowledge"),
    )


def find_duplicate_dois(citations: DataFrame) -> DataFrame:
    """Return articles that share a trimmed, lowercased DOI, marking the latest in each group as preferred."""
    columns = "file_name", "ingestion_ts", "source_id", "title"
    normalized = citations.select(lower(trim("doi")).alias("doi_key"), *columns).filter(
        col("doi_key") != ""
    )
    doi_groups = normalized.groupBy("doi_key").agg(
        count("*").alias("group_size"), F.max(struct(*columns)).alias("preferred")
    )
    return join_salted(
        normalized, doi_groups.filter("group_size > 1"), "doi_key"
    ).select(
        "source_id",
        "doi_key",
        "group_size",
        col("preferred.source_id").alias("preferred_id"),
        col("title").eqNullSafe(col("preferred.title")).alias("same_title"),
    )


def find_duplicate_headings(citations: DataFrame) -> DataFrame:
    """Return MeSH headings duplicated within an article, with the first and last position of each."""
    keys = zip_with(
        "mesh_terms.descriptor_ui",
        "mesh_terms.descriptor_name",
        lambda ui, name: coalesce(ui, name),
    )
    article_keys = citations.select("source_id", keys.alias("keys"))
    with_duplicates = article_keys.filter(size(array_distinct("keys")) < size("keys"))
    exploded = with_duplicates.select(
        "source_id", posexplode("keys").alias("index", "key")
    )
    rank = col("index") + 1
    return Unique(("source_id", "mesh_id")).repeated_values(
        exploded.withColumn("mesh_id", uuid5(col("key"))),
        F.min(rank).alias("first_rank"),
        F.max(rank).alias("last_rank"),
    )


def _reject_json_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not JSON")


def _canonicalize_json_batch(texts: pa.Array) -> pa.Array:
    def try_canonicalize(text: str) -> str | None:
        try:
            return canonical_json(json.loads(text))
        except (TypeError, ValueError):
            return None

    return pa.array(map(try_canonicalize, texts.to_pylist()), pa.string())


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate JSON path counts per batch so each task emits only a few rows per path."""
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    for batch in batches:
        document_counts, occurrence_counts = Counter(), Counter()
        for feed, text in zip(batch["feed"].to_pylist(), batch["raw_data"].to_pylist()):
            try:
                document = decoder.decode(text)
            except (TypeError, ValueError):
                continue
            path_keys = [
                (feed, path, _JSON_TYPES[type(value)])
                for path, value in _walk_json_paths(document)
            ]
            document_counts.update(set(path_keys))
            occurrence_counts.update(path_keys)
        if rows := [
            (*key, document_counts[key], total)
            for key, total in occurrence_counts.items()
        ]:
            column_names = ["feed", "path", "json_type", "documents", "occurrences"]
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows)], names=column_names
            )


def _walk_json_paths(document: Any) -> Iterator[tuple[str, Any]]:
    stack = list(document.items()) if isinstance(document, dict) else []
    while stack:
        path, value = entry = stack.pop()
        yield entry
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", item) for item in value]
