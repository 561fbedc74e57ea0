"""Transform raw records into a single change log of upserts and deletes with a fixed schema."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    from_json,
    inline,
    lit,
    octet_length,
    raise_error,
    struct,
    transform,
    translate,
    try_parse_json,
    when,
)

from citelake.functions import citation
from citelake.functions.documents import text_at
from citelake.functions.identifiers import content_hash
from citelake.functions.text import join_non_null, list_length
from citelake.operators.changes import DELETE, UPSERT, is_upsert
from citelake.sources.feed import BASELINE, UPDATES

ENVELOPE_COLUMNS = ("file_name", "record_index", "ingestion_ts", "content_hash")

# Limits of Spark's JSON parser: the maximum nesting depth and a document size known to be safe.
_MAX_JSON_DEPTH = 1000
_SAFE_JSON_BYTES = 8 << 20
_CANONICAL_END = r'"_record_type": "\w+"\}\z'


def to_raw_records(shredded_df: DataFrame, ingestion_ts: Column | float) -> DataFrame:
    """Convert shredded records to the raw table schema: feed, file, index, ingestion time, hash and document."""
    return shredded_df.select(
        "feed",
        "file_name",
        "record_index",
        lit(ingestion_ts).cast("double").alias("ingestion_ts"),
        content_hash(col("document")).alias("content_hash"),
        col("document").alias("raw_data"),
    )


def stage_baseline(raw: DataFrame) -> DataFrame:
    """Stage one upsert per citation record. Delete records in the baseline are ignored."""
    return stage(with_feed(raw, BASELINE))


def stage_updates(raw: DataFrame) -> DataFrame:
    """Stage one upsert per citation record and one delete per PMID listed in a delete record."""
    return stage(with_feed(raw, UPDATES))


def change_log(baseline_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Stage all events from both raw tables without deduplication, including events that have no PMID."""
    return stage(union_feeds(baseline_df, updates_df))


def with_feed(raw: DataFrame, feed: str) -> DataFrame:
    """Prepend a ``feed`` column to the rows of a raw table."""
    return raw.select(lit(feed).alias("feed"), "*")


def union_feeds(baseline_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Union both raw tables, tagging each row with its ``feed``."""
    return with_feed(baseline_df, BASELINE).unionByName(with_feed(updates_df, UPDATES))


def keyed_events(raw: DataFrame) -> DataFrame:
    """Extract change events with their ``operation``, ``pmid`` and, for upserts, ``raw_data``.

    ``raw`` must have a ``feed`` column. Only the document keys are parsed, which is enough to merge and validate
    events. Malformed JSON is skipped. A well-formed document that Spark cannot parse fails the job with an error
    that gives its file name and record index.
    """
    return _explode_events(raw, whole=False).drop("document")


def stage(raw: DataFrame) -> DataFrame:
    """Extract change events, including each upsert's parsed citation (``document``) and typed fields.

    Each record is read and parsed once, and the optimizer prunes the fields that a query does not use.
    """
    return _explode_events(raw, whole=True).withColumns(_field_columns())


def with_fields(events_df: DataFrame) -> DataFrame:
    """Add the columns produced by ``stage`` to keyed events, so that they can be filtered before full parsing."""
    # Wrap the document in a generator so that it is not re-parsed for each filter on one of its fields.
    document = coalesce(
        _parse_raw_data(whole=True)["MedlineCitation"],
        when(_exceeds_parser_limits(), _parser_limit_error()),
    )
    return events_df.withColumn("document", explode(array(document))).withColumns(
        _field_columns()
    )


def staging_view_filters() -> dict[str, Column]:
    """Return the predicate that selects each staging model's rows from the change log."""
    feed = col("feed")
    return {
        "stage_baseline": feed == BASELINE,
        "stage_updates": feed == UPDATES,
        "change_log": lit(True),
    }


def register_staging_views(staged_df: DataFrame) -> None:
    """Register the three staging models of a change log as temporary views."""
    for model, predicate in staging_view_filters().items():
        staged_df.filter(predicate).createOrReplaceTempView(model)


def record_type() -> Column:
    """Return a raw record's type marker: ``citation`` or ``delete``."""
    return _parse_raw_data(whole=False)["_record_type"]


def list_summaries() -> list[Column]:
    """Return an upsert's summary columns: comma-separated ``languages``, ``author_count`` and ``mesh_count``."""
    document = col("document")
    return [
        join_non_null(col("languages"), ",").alias("languages"),
        when(is_upsert(), list_length(citation.author_nodes(document))).alias(
            "author_count"
        ),
        when(is_upsert(), list_length(citation.heading_nodes(document))).alias(
            "mesh_count"
        ),
    ]


def _parse_raw_data(whole: bool) -> Column:
    """Parse the top level of ``raw_data``, keeping only a citation's PMIDs unless ``whole`` is set."""
    citation_type = "variant" if whole else "struct<PMID variant>"
    schema = f"_record_type string, MedlineCitation {citation_type}, DeleteCitation variant, _malformed string"
    return from_json(
        "raw_data",
        schema,
        {"columnNameOfCorruptRecord": "_malformed", "allowSingleQuotes": "false"},
    )


def _explode_events(raw: DataFrame, whole: bool) -> DataFrame:
    """Explode records into upserts and deletes with a single generator, so that the table is scanned once."""
    return raw.withColumn("record", _parse_raw_data(whole)).select(
        "feed", *ENVELOPE_COLUMNS, inline(_record_events(whole))
    )


@cache
def _record_events(whole: bool) -> Column:
    def build_event(
        operation: str,
        pmid: Column,
        raw_data: Column | None = None,
        document: Column | None = None,
    ) -> Column:
        return struct(
            lit(operation).alias("operation"),
            pmid.alias("pmid"),
            lit(raw_data).cast("string").alias("raw_data"),
            lit(document).cast("variant").alias("document"),
        )

    citation_col = col("record.MedlineCitation")
    record_type_col = col("record._record_type")
    if whole:
        upsert = build_event(
            UPSERT, citation.pmid(citation_col), col("raw_data"), citation_col
        )
    else:
        upsert = build_event(
            UPSERT, text_at(citation_col["PMID"], "$[0]"), col("raw_data")
        )
    deletes = transform(
        citation.deleted_pmids(col("record.DeleteCitation")),
        lambda pmid: build_event(DELETE, pmid),
    )
    # The parser also flags a non-object citation as corrupt. That still yields an event; malformed JSON does not.
    corrupt_record = col("record._malformed")
    is_valid_json = corrupt_record.isNull() | try_parse_json(corrupt_record).isNotNull()
    events = when(record_type_col == "citation", array(upsert)).when(
        (col("feed") == UPDATES) & (record_type_col == "delete"), deletes
    )
    return when(is_valid_json, events).when(
        _exceeds_parser_limits(), _parser_limit_error()
    )


def _exceeds_parser_limits() -> Column:
    """Check whether an unparseable document looks well-formed but exceeds Spark's depth or size limit."""
    raw_json = col("raw_data")
    size_bytes = octet_length("raw_data")
    open_count, close_count = (
        size_bytes - octet_length(translate(raw_json, brackets, ""))
        for brackets in ("[{", "]}")
    )
    is_complete = (open_count == close_count) & raw_json.contains('"_record_type"')
    return ((open_count > _MAX_JSON_DEPTH) | (size_bytes > _SAFE_JSON_BYTES)) & (
        is_complete | raw_json.rlike(_CANONICAL_END)
    )


def _parser_limit_error() -> Column:
    message = "Record %d of %s is too deep or too long for Spark's JSON parser"
    return raise_error(format_string(message, "record_index", "file_name"))


@cache
def _field_columns() -> dict[str, Column]:
    document = col("document")
    return {
        "title": citation.title(document),
        "abstract_text": citation.abstract_text(document),
        "pub_year": citation.pub_year(document),
        "pub_month": citation.date_part(document, "Month"),
        "pub_day": citation.date_part(document, "Day"),
        "medline_date": citation.date_part(document, "MedlineDate"),
        "doi": citation.doi(document),
        "languages": citation.languages(document),
        "authors": citation.authors(document),
        "mesh_terms": citation.mesh_terms(document),
    }
