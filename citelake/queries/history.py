"""Queries for a mirror's change history and data integrity audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from citelake.analytics import audits, estimates, history
from citelake.operators.changes import latest_events
from citelake.operators.quality import violating_rows
from citelake.plans.checks import EVENT_CHECKS
from citelake.queries.inputs import keyed_changes, raw_records, staged_changes
from citelake.sources.dataset import Dataset

DEFAULT_AS_OF_TS = dt.datetime(2025, 5, 15, tzinfo=dt.UTC).timestamp()


def latest_event_per_pmid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged event for each article, regardless of operation."""
    return latest_events(Dataset(spark, data_dir).change_events())


def citation_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each article with the event that superseded it."""
    return history.version_history(Dataset(spark, data_dir).change_events())


def mirror_as_of(
    spark: SparkSession, data_dir: str, instant: float = DEFAULT_AS_OF_TS
) -> DataFrame:
    """Return the snapshot that a full build would have produced at ``instant`` (epoch seconds)."""
    return history.snapshot_as_of(Dataset(spark, data_dir).change_events(), instant)


def file_effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each update file's inserts, updates and deletes, and the resulting active article count."""
    return history.file_change_summary(Dataset(spark, data_dir).change_events())


def deletion_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every article ever deleted, with when it was deleted, its title then and whether it was reinstated."""
    return history.deletion_history(Dataset(spark, data_dir).change_events())


def incremental_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that differ between daily merges and a full build because of late-arriving files."""
    return history.incremental_drift(Dataset(spark, data_dir).change_events())


def watermark_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that were never applied to the stored mirror and that incremental runs will skip."""
    data = Dataset(spark, data_dir)
    return history.watermark_gaps(data.citations(), data.change_events())


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List articles added, removed or changed since the annual baseline, with the changed fields."""
    return history.release_diff(staged_changes(spark, data_dir))


def reissue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare content hashes to measure how much of each update file is new content."""
    return history.upsert_breakdown(keyed_changes(spark, data_dir))


def check_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged events that lack a PMID or a known operation, one row per failed check."""
    return violating_rows(
        Dataset(spark, data_dir).change_events().drop("title"), EVENT_CHECKS
    )


def check_repeated_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate article-heading pairs that would fail the heading table's uniqueness check."""
    return audits.find_duplicate_headings(Dataset(spark, data_dir).citations())


def content_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records whose content no longer matches the stored hash."""
    return audits.find_hash_mismatches(raw_records(spark, data_dir))


def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file in the raw tables was loaded completely and exactly once."""
    return audits.audit_loads(raw_records(spark, data_dir))


def bronze_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths in the raw documents and their value types in each feed."""
    return audits.profile_json_paths(raw_records(spark, data_dir))


def publication_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each current article's publication date is known, defaulted or invalid."""
    return audits.audit_publication_dates(staged_changes(spark, data_dir))


def field_completeness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles with each field populated, per publication year."""
    return audits.completeness_by_year(Dataset(spark, data_dir).citations())


def shared_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DOIs duplicated across PMIDs, with one preferred record for each."""
    return audits.find_duplicate_dois(Dataset(spark, data_dir).citations())


def approx_most_changed_pmids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently changed articles with approximate event counts."""
    return estimates.most_changed_pmids(Dataset(spark, data_dir).change_events())


def approx_rolling_changed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct counts of changed articles."""
    return estimates.rolling_changed_articles(Dataset(spark, data_dir).change_events())
