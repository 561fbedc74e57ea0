"""Change history analytics over the staged event log of a mirror."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    lag,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from citelake.functions.dates import utc_day
from citelake.operators.changes import (
    DELETE,
    FEED_ORDER,
    UPSERT,
    drop_null_keys,
    feed_position,
    high_water_mark,
    is_delete,
    is_upsert,
    latest_per_key,
    filter_valid_events,
)
from citelake.operators.current import staged_date
from citelake.operators.joins import join_salted
from citelake.operators.ranking import with_lag_lead_cumsum
from citelake.operators.staging import list_summaries
from citelake.sources.feed import BASELINE, UPDATES
from citelake.sources.scratch import materialize

COMPARED_FIELDS = (
    "title",
    "abstract_text",
    "doi",
    "publication_date",
    "languages",
    "author_count",
    "mesh_count",
)


def version_history(events: DataFrame) -> DataFrame:
    """Return one numbered version per article upsert, with the event that superseded or deleted it."""
    windowed = with_lag_lead_cumsum(
        filter_valid_events(events),
        "pmid",
        FEED_ORDER,
        neighbour=struct("operation", "file_name"),
        addend=is_upsert().cast("int"),
    )
    return windowed.filter(is_upsert()).select(
        "pmid",
        col("running").alias("version"),
        "file_name",
        "ingestion_ts",
        "title",
        col("following.operation").alias("closed_by"),
        col("following.file_name").alias("closed_in"),
        col("following").isNull().alias("is_current"),
    )


def snapshot_as_of(events: DataFrame, as_of_ts: float) -> DataFrame:
    """Return the articles a full build would have contained at ``as_of_ts`` (epoch seconds).

    The ``since`` column gives each article's current status relative to the snapshot: same, revised or deleted.
    """
    latest = (
        filter_valid_events(events)
        .groupBy("pmid")
        .agg(
            F.max(
                when(
                    col("ingestion_ts") <= as_of_ts, feed_position("operation", "title")
                )
            ).alias("then"),
            F.max(feed_position("operation")).alias("now"),
        )
    )
    unchanged = struct(*(f"then.{c}" for c in FEED_ORDER)) == struct(
        *(f"now.{c}" for c in FEED_ORDER)
    )
    status = (
        when(unchanged, "same")
        .when(col("now.operation") == DELETE, "deleted")
        .otherwise("revised")
    )
    return latest.filter(col("then.operation") == UPSERT).select(
        "pmid",
        "then.title",
        "then.file_name",
        "then.ingestion_ts",
        status.alias("since"),
    )


def file_change_summary(events: DataFrame) -> DataFrame:
    """Count inserts, updates, deletes and resulting live articles per file, replaying from an empty mirror."""
    file_states = (
        filter_valid_events(events)
        .groupBy("pmid", "file_name")
        .agg(max_by(is_upsert(), struct("ingestion_ts", "record_index")).alias("live"))
    )
    # After the aggregation, each PMID has at most one row per file, regardless of its event count.
    previous_state = lag("live", default=False).over(
        Window.partitionBy("pmid").orderBy("file_name")
    )
    is_live = col("live")
    was_live = col("was_live")
    counts = (
        file_states.withColumn("was_live", previous_state)
        .groupBy("file_name")
        .agg(
            count_if(is_live & ~was_live).alias("inserted"),
            count_if(is_live & was_live).alias("updated"),
            count_if(~is_live & was_live).alias("deleted"),
            count_if(~is_live & ~was_live).alias("void_deletes"),
        )
    )
    delta = col("inserted") - col("deleted")
    windowed = with_lag_lead_cumsum(
        materialize(counts.withColumn("mirror", lit(0))),
        "mirror",
        ["file_name"],
        addend=delta,
    )
    return windowed.select(*counts.columns, col("running").alias("live_after"))


def deletion_history(events: DataFrame) -> DataFrame:
    """Return every article ever deleted, with the deleting files, its last title and any reinstatement."""
    keyed_events = drop_null_keys(events)
    deletions = materialize(
        keyed_events.filter(is_delete())
        .groupBy("pmid")
        .agg(
            count_distinct("file_name").alias("delete_files"),
            F.min("file_name").alias("first_deleted_in"),
            F.max(feed_position()).alias("last_delete"),
        )
    )
    upserts = join_salted(
        keyed_events.filter(is_upsert()),
        deletions.select("pmid", "last_delete"),
        "pmid",
    )
    precedes_last_delete = feed_position() < col("last_delete")
    upsert_summary = upserts.groupBy("pmid").agg(
        F.max(when(precedes_last_delete, feed_position("title")))["title"].alias(
            "last_title"
        ),
        F.min(when(~precedes_last_delete, col("file_name"))).alias("reinstated_in"),
    )
    return deletions.join(upsert_summary, "pmid", "left").select(
        "pmid",
        "delete_files",
        "first_deleted_in",
        col("last_delete.file_name").alias("last_deleted_in"),
        "last_title",
        "reinstated_in",
    )


def incremental_drift(events: DataFrame) -> DataFrame:
    """Find articles where daily incremental merges diverge from a full build due to late-arriving files."""
    latest = (
        filter_valid_events(events)
        .groupBy("pmid")
        .agg(
            F.max(feed_position("operation")).alias("full"),
            F.max(struct(utc_day(col("ingestion_ts")), *FEED_ORDER, "operation")).alias(
                "daily"
            ),
        )
    )
    in_full = col("full.operation") == UPSERT
    in_daily = col("daily.operation") == UPSERT
    full_file = col("full.file_name")
    daily_file = col("daily.file_name")
    drift = (
        when(in_daily & ~in_full, "resurrected")
        .when(in_full & ~in_daily, "lost")
        .when(in_full & (full_file != daily_file), "stale")
    )
    comparison = latest.select(
        "pmid",
        drift.alias("drift"),
        full_file.alias("full_file"),
        daily_file.alias("daily_file"),
    )
    return comparison.dropna(subset="drift")


def watermark_gaps(target: DataFrame, events: DataFrame) -> DataFrame:
    """Find the latest events not applied to ``target`` that every merge skips due to its high-water mark."""
    watermark = high_water_mark(target)
    latest = latest_per_key(
        filter_valid_events(events).select("pmid", "operation", *FEED_ORDER), "pmid"
    )
    skipped_events = latest.filter(col("ingestion_ts") <= watermark).withColumnRenamed(
        "file_name", "event_file"
    )
    target_rows = target.select(
        col("source_id").alias("pmid"), col("file_name").alias("stored_file")
    )
    event_file = col("event_file")
    stored_file = col("stored_file")
    gap_type = (
        when(is_upsert() & stored_file.isNull(), "missing")
        .when(is_upsert() & (event_file > stored_file), "stale")
        .when(is_delete() & (event_file >= stored_file), "undeleted")
    )
    gaps = (
        skipped_events.join(target_rows, "pmid", "left")
        .withColumn("gap", gap_type)
        .dropna(subset="gap")
    )
    return gaps.select(
        "pmid", "gap", event_file, stored_file, lit(watermark).alias("mark")
    )


def upsert_breakdown(changes: DataFrame) -> DataFrame:
    """Count each update file's upserts by type: new, reinstated, identical to the previous version, or revised."""
    events = materialize(
        drop_null_keys(changes).select(
            "feed", "pmid", "operation", "content_hash", *FEED_ORDER
        )
    )
    windowed = with_lag_lead_cumsum(
        events, "pmid", FEED_ORDER, neighbour=struct("operation", "content_hash")
    )
    follows_upsert = col("previous.operation") == UPSERT
    same_content = col("previous.content_hash") == col("content_hash")
    return (
        windowed.filter(is_upsert() & (col("feed") == UPDATES))
        .groupBy("file_name")
        .agg(
            count_if(col("previous").isNull()).alias("first_seen"),
            count_if(~follows_upsert).alias("reinstated"),
            count_if(follows_upsert & same_content).alias("identical"),
            count_if(follows_upsert & ~same_content).alias("revised"),
        )
    )


def release_diff(changes: DataFrame) -> DataFrame:
    """Return the articles added, removed or changed since the baseline, with the fields that changed."""
    # Compare abstracts by hash to avoid shuffling the full text.
    abstract_hash = sha2("abstract_text", 256).alias("abstract_text")
    fields = struct(
        "file_name", "title", abstract_hash, "doi", staged_date(), *list_summaries()
    )
    versions = drop_null_keys(changes).select(
        "pmid", "feed", *FEED_ORDER, when(is_upsert(), fields).alias("fields")
    )
    comparison = versions.groupBy(col("pmid").alias("source_id")).agg(
        max_by("fields", when(col("feed") == BASELINE, feed_position())).alias(
            "before"
        ),
        max_by("fields", feed_position()).alias("after"),
    )
    before, after = col("before"), col("after")
    status = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_fields = _differing_fields(before, after)
    return comparison.filter(
        (before.isNull() != after.isNull()) | (changed_fields != "")
    ).select(
        "source_id",
        status.alias("status"),
        when(status == "changed", changed_fields).alias("changed_fields"),
        before["file_name"].alias("before_file"),
        after["file_name"].alias("after_file"),
    )


def _differing_fields(before: Column, after: Column) -> Column:
    return concat_ws(
        ",",
        *(
            when(~before[name].eqNullSafe(after[name]), name)
            for name in COMPARED_FIELDS
        ),
    )
