"""Shared query inputs derived from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelake.operators.staging import union_feeds, change_log, keyed_events
from citelake.sources.dataset import Dataset
from citelake.sources.feed import BASELINE, UPDATES


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw baseline and update tables, tagging each row with its ``feed``."""
    data = Dataset(spark, data_dir)
    return union_feeds(data.raw(BASELINE), data.raw(UPDATES))


def staged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change log from the raw baseline and update tables."""
    data = Dataset(spark, data_dir)
    return change_log(data.raw(BASELINE), data.raw(UPDATES))


def keyed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change events without parsed fields, for jobs that parse only the latest event per key."""
    return keyed_events(raw_records(spark, data_dir))
