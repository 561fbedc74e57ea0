"""Incrementally merge a change log into the current table, based on the table's high-water mark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from citelake.operators.changes import (
    filter_after_watermark,
    high_water_mark,
    is_delete,
    is_valid,
    latest_events,
)
from citelake.operators.current import (
    current_citations,
    with_article_keys,
    latest_versions,
)
from citelake.sources.keyed import ChangeBatch
from citelake.sources.warehouse import Warehouse


def refresh_current(
    warehouse: Warehouse,
    changes_df: DataFrame,
    full_refresh: bool = False,
    strict: bool = False,
) -> None:
    """Merge the events ingested after the latest stored row; ``full_refresh`` rebuilds the table from all events.

    In a merge, each PMID's latest event replaces or deletes the stored row without comparing versions. The watermark
    is derived from the remaining rows, so an event that left no row can be reprocessed by the next run. For a warehouse
    with its own raw tables, :func:`citelake.plans.build.update_warehouse` tracks the merged loads instead.
    """
    if full_refresh or not warehouse.current.exists():
        warehouse.current.replace(
            current_citations(changes_df, strict, clustered=True), clustered=True
        )
    else:
        batch_df = filter_after_watermark(
            changes_df, high_water_mark(warehouse.current.read())
        )
        warehouse.current.merge(latest_versions(batch_df, strict), delete=is_delete())


def merge_staged_events(warehouse: Warehouse, events_df: DataFrame) -> DataFrame:
    """Merge externally staged events, which have a subset of the article columns and no document.

    Only each PMID's latest event after the watermark is applied. If its operation is unknown, it is a no-op.
    Returns (source_id, action) for each article that was ``inserted``, ``updated`` or ``deleted``.
    """
    current_df = warehouse.current.read()
    latest_df = with_article_keys(
        latest_events(
            filter_after_watermark(events_df, high_water_mark(current_df))
        ).filter(is_valid())
    )
    joined_df = latest_df.join(
        current_df.select("source_id", lit(True).alias("stored")), "source_id", "left"
    )
    action = (
        when(is_delete(), "deleted")
        .when(col("stored"), "updated")
        .otherwise("inserted")
    )
    batch = ChangeBatch(
        joined_df.filter(col("stored") | ~is_delete()).withColumn("action", action),
        "source_id",
    )
    warehouse.current.apply(batch, batch.rows.filter(~is_delete()))
    return batch.rows.select("source_id", "action")
