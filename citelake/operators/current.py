"""Derive the current version of each article from its latest event, excluding deleted articles."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_json, transform

from citelake import schemas
from citelake.functions import dates
from citelake.functions.identifiers import uuid5
from citelake.operators.changes import FEED_ORDER, is_upsert, latest_events
from citelake.operators.staging import with_fields


@cache
def staged_date(strict: bool = False) -> Column:
    """Build ``publication_date`` from a staged event's date parts."""
    parts = col("pub_year"), col("pub_month"), col("pub_day")
    return dates.publication_date(*parts, strict=strict).alias("publication_date")


def with_article_keys(events: DataFrame) -> DataFrame:
    """Rename ``pmid`` to ``source_id`` and derive a deterministic ``record_uuid`` from it."""
    return events.withColumnRenamed("pmid", "source_id").withColumn(
        "record_uuid", uuid5(col("source_id"))
    )


def latest_versions(
    changes: DataFrame, strict: bool = False, clustered: bool = False
) -> DataFrame:
    """Return each PMID's latest event in the current table's schema, plus its ``operation``.

    Fields are extracted after deduplication, so only the raw document is shuffled and only the latest is parsed.
    ``clustered`` range-partitions and sorts by PMID before extraction, to match the layout of stored tables.
    """
    latest = latest_events(changes.select("pmid", "operation", *FEED_ORDER, "raw_data"))
    if clustered:
        latest = latest.repartitionByRange("pmid").sortWithinPartitions("pmid")
    articles = with_article_keys(with_fields(latest)).withColumn(
        "publication_date", staged_date(strict)
    )
    return articles.select(*schemas.parsed(schemas.CURRENT).names, "operation")


def current_citations(
    changes: DataFrame, strict: bool = False, clustered: bool = False
) -> DataFrame:
    """Build the current table from a change log. The latest event replaces the whole row; older ones are not merged.

    With ``strict``, an invalid publication date fails the job instead of becoming null.
    """
    return (
        latest_versions(changes, strict, clustered)
        .filter(is_upsert())
        .drop("operation")
    )


def latest_fields(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``source_id``, ``operation`` and ``columns`` from each PMID's latest event.

    The columns are projected before deduplication to avoid shuffling full documents.
    """
    latest = latest_events(changes.select("pmid", "operation", *FEED_ORDER, *columns))
    return latest.withColumnRenamed("pmid", "source_id").drop(*FEED_ORDER)


def current_fields(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``source_id`` and ``columns`` of each current article, for jobs that need only a few fields."""
    return latest_fields(changes, *columns).filter(is_upsert()).drop("operation")


def import_citations(citations: DataFrame) -> DataFrame:
    """Convert another mirror's articles (``schemas.STORED_CITATIONS``) to the current table's schema."""
    mesh_terms = transform(
        "mesh_terms",
        lambda term: term.withField("qualifier_json", to_json(term["qualifiers"])),
    )
    derived_columns = {"record_uuid": uuid5(col("source_id")), "mesh_terms": mesh_terms}
    return citations.withColumns(derived_columns).to(schemas.parsed(schemas.CURRENT))
