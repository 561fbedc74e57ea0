"""Filter and deduplicate a change log of upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from citelake.operators.ranking import top_per_group

UPSERT = "upsert"
DELETE = "delete"

# Sort key for events; larger values are later. The file name takes precedence over the ingestion time.
FEED_ORDER = ("file_name", "ingestion_ts", "record_index")


def is_upsert() -> Column:
    """Return whether an event inserts or replaces its article."""
    return col("operation") == UPSERT


def is_delete() -> Column:
    """Return whether an event deletes its article."""
    return col("operation") == DELETE


def is_valid() -> Column:
    """Return whether an event has a PMID and a known operation."""
    return col("pmid").isNotNull() & col("operation").isin(UPSERT, DELETE)


def feed_position(*payload: Column | str) -> Column:
    """Build a struct that sorts in feed order and includes ``payload``, so ``max`` returns the latest event."""
    return struct(*FEED_ORDER, *payload)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a PMID and a known operation."""
    return events.filter(is_valid())


def drop_null_keys(events: DataFrame) -> DataFrame:
    """Drop events with a null PMID."""
    return events.filter(col("pmid").isNotNull())


def latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Deduplicate on ``key``, keeping the entire latest row according to ``order_by``."""
    return top_per_group(df, [key], [desc(column) for column in order_by], 1).drop(
        "rank"
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each PMID, regardless of operation."""
    return latest_per_key(drop_null_keys(events), "pmid")


def high_water_mark(df: DataFrame) -> float:
    """Return the maximum ingestion timestamp, or 0 if there are no rows."""
    return df.agg(F.max("ingestion_ts")).first()[0] or 0.0


def filter_after_watermark(events: DataFrame, watermark: float | None) -> DataFrame:
    """Keep events ingested strictly after ``watermark``, or all events if it is None."""
    return (
        events if watermark is None else events.filter(col("ingestion_ts") > watermark)
    )
