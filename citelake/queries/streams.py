"""Queries that replay a data directory through a streaming job, with restarts, and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelake.operators.staging import union_feeds
from citelake.plans.build import article_overview
from citelake.queries.feeds import PUBLISHED_COLUMNS, record_listing
from citelake.sources.archive import filter_archived_feeds
from citelake.sources.dataset import Dataset
from citelake.sources.feed import BASELINE, UPDATES
from citelake.sources.scratch import create_scratch_folder
from citelake.sources.warehouse import Warehouse
from citelake.streaming.events import (
    CurrentRows,
    DailyCounts,
    DeletionAlerts,
    DeduplicatedEvents,
    RevisionBursts,
    StreamJob,
)
from citelake.streaming.headings import HeadingCounts
from citelake.streaming.mirror import land_files, maintain_mirror
from citelake.streaming.replay import replay_files, replay_rows


def stream_feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each arriving file into the raw tables and list the records."""
    warehouse = Warehouse.temporary(spark)
    replay_files(
        filter_archived_feeds(Dataset(spark, data_dir).feed_files()),
        lambda files: land_files(files, warehouse),
    )
    return record_listing(
        union_feeds(warehouse.raw(BASELINE), warehouse.raw(UPDATES))
    ).drop("ingestion_ts")


def stream_mirror_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mirror as files arrive and return each article with a summary of its published rows."""
    warehouse = Warehouse.temporary(spark)
    archive = filter_archived_feeds(Dataset(spark, data_dir).feed_files())
    replay_files(archive, lambda files: maintain_mirror(files, warehouse))
    return article_overview(warehouse).select(
        "source_id", "record_uuid", "title", *PUBLISHED_COLUMNS
    )


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply out-of-order upserts and deletes and return the current row for each article."""
    return _replay_events(
        CurrentRows(spark, create_scratch_folder(spark, "stream")), data_dir
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged events that were delivered more than once."""
    return _replay_events(
        DeduplicatedEvents(spark, create_scratch_folder(spark, "stream")), data_dir
    )


def stream_daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change stream's daily event count, delete ratio and invalid event count."""
    return _replay_events(
        DailyCounts(spark, create_scratch_folder(spark, "stream")), data_dir
    )


def stream_revision_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more changes to one article, with gaps of at most two days."""
    return _replay_events(
        RevisionBursts(spark, create_scratch_folder(spark, "stream")), data_dir
    )


def stream_deletion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each delete event that matches an article in the stored mirror."""
    mirror = Dataset(spark, data_dir).citations()
    return _replay_events(
        DeletionAlerts(spark, create_scratch_folder(spark, "stream"), mirror), data_dir
    )


def stream_heading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per subject heading, starting from the baseline and applying updates incrementally."""
    data = Dataset(spark, data_dir)
    job = HeadingCounts(spark, create_scratch_folder(spark, "stream"))
    job.start_from(data.raw(BASELINE))
    replay_rows(data.raw(UPDATES), job.writer)
    return job.result()


def _replay_events(job: StreamJob, data_dir: str) -> DataFrame:
    replay_rows(Dataset(job.spark, data_dir).change_events(), job.writer)
    return job.result()
