"""Queries over XML feed files: ingestion, end-to-end pipeline runs and file-level reports.

The data directory archives the files as table rows. Ingestion queries restore them to scratch folders in
arrival order, then run exactly as they would against the publisher.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, to_date, when

from citelake.analytics import files as file_reports
from citelake.functions.dates import utc_date
from citelake.operators.shred import flatten_markup, shred_xml, validate_files
from citelake.operators.staging import with_feed, record_type
from citelake.plans.build import UNPUBLISHED_DEFAULTS, article_overview
from citelake.plans.ingest import read_feed_state, load_feed, pending_files
from citelake.plans.mirror import refresh_mirror
from citelake.sources.archive import filter_archived_feeds, restore_files
from citelake.sources.dataset import Dataset
from citelake.sources.feed import BASELINE, FEED_FOLDERS, UPDATES
from citelake.sources.scratch import materialize, create_scratch_folder
from citelake.sources.warehouse import Warehouse
from citelake.sources.xml import UnreadableFile

log = logging.getLogger(__name__)

PUBLISHED_COLUMNS = (
    "publication_date",
    "file_name",
    "in_knowledge",
    "author_rows",
    "mesh_rows",
)


def mirror_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on both feeds and return each article with a summary of its published rows."""
    warehouse = Warehouse.temporary(spark)
    refresh_mirror(
        _restore_to_new_folder(_read_feed(spark, data_dir)), warehouse, "all"
    )
    return article_overview(warehouse).select(
        "source_id", "record_uuid", "title", "doi", "abstract_text", *PUBLISHED_COLUMNS
    )


def mirror_refresh_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the annual baseline only and return the knowledge table."""
    warehouse = Warehouse.temporary(spark)
    refresh_mirror(
        _restore_to_new_folder(_read_feed(spark, data_dir, BASELINE)),
        warehouse,
        BASELINE,
    )
    return warehouse.knowledge.read().select(
        "source_id",
        "record_uuid",
        "title",
        "doi",
        "abstract_text",
        "publication_year",
        "publication_date",
        array_join("languages", ",").alias("languages"),
        "file_name",
    )


def mirror_refresh_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mirror from the baseline, apply the updates one day at a time, and return the articles."""
    warehouse = Warehouse.temporary(spark)
    base = _restore_to_new_folder(_read_feed(spark, data_dir, BASELINE))
    refresh_mirror(base, warehouse, BASELINE)
    for _ in _replay_daily_arrivals(_read_feed(spark, data_dir, UPDATES), base):
        refresh_mirror(base, warehouse, UPDATES)
    return article_overview(warehouse).select(
        "source_id", "record_uuid", "title", "doi", *PUBLISHED_COLUMNS
    )


def mirror_new_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build last year's mirror, replace its baseline with the next release, and return each article's status.

    Last year's updates still apply, but the new release takes precedence because its file names sort later. An article
    missing from the release is therefore ``carried`` if an old update contains it, and ``removed`` otherwise.
    """
    warehouse = Warehouse.temporary(spark)
    refresh_mirror(_restore_to_new_folder(_read_feed(spark, data_dir)), warehouse)
    before = materialize(
        warehouse.current.read().select(
            "source_id", col("file_name").alias("before_file")
        )
    )
    previous_ingestion_ts = read_feed_state(warehouse, UPDATES).ingestion_ts
    base = _restore_to_new_folder(
        filter_archived_feeds(Dataset(spark, data_dir).next_release_files())
    )
    refresh_mirror(base, warehouse, new_release=True)
    refresh_mirror(base, warehouse)

    status = (
        when(col("before_file").isNull(), "added")
        .when(col("file_name").isNull(), "removed")
        .when(col("ingestion_ts") <= previous_ingestion_ts, "carried")
        .otherwise("replaced")
    )
    joined = before.join(article_overview(warehouse), "source_id", "full").fillna(
        UNPUBLISHED_DEFAULTS
    )
    columns = (
        "before_file",
        "file_name",
        "record_uuid",
        "title",
        "doi",
        "publication_date",
        *UNPUBLISHED_DEFAULTS,
    )
    return joined.select("source_id", status.alias("status"), *columns)


def ingest_baseline_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace last year's raw baseline in two runs, with the second resuming from the cursor."""
    warehouse = Warehouse.temporary(spark)
    warehouse.append_raw(
        with_feed(Dataset(spark, data_dir).raw(BASELINE), BASELINE), "imported"
    )
    base = _restore_to_new_folder(_read_feed(spark, data_dir, BASELINE))
    first_batch_size = (len(pending_files(warehouse, base, BASELINE)) + 1) // 2
    load_feed(warehouse, base, BASELINE, max_files=first_batch_size)
    load_feed(warehouse, base, BASELINE)
    return record_listing(warehouse.raw(BASELINE)).drop("ingestion_ts")


def ingest_updates_by_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's update files after the cursor and return each record with its load date."""
    warehouse = Warehouse.temporary(spark)
    base = create_scratch_folder(spark, "feeds")
    for day in _replay_daily_arrivals(_read_feed(spark, data_dir, UPDATES), base):
        end_of_day = dt.datetime.combine(day, dt.time(23, 59, 59), dt.UTC)
        load_feed(warehouse, base, UPDATES, now=end_of_day.timestamp())
    records = record_listing(warehouse.raw(UPDATES))
    return records.withColumn("loaded_on", utc_date(col("ingestion_ts"))).drop(
        "ingestion_ts"
    )


def ingest_failed_load_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file's first non-empty download; if one is corrupt, retry with the first valid downloads."""
    warehouse = Warehouse.temporary(spark)
    downloads = (
        Dataset(spark, data_dir)
        .feed_downloads()
        .withColumn("folder", lit(FEED_FOLDERS[UPDATES]))
    )
    try:
        load_feed(
            warehouse,
            _restore_to_new_folder(file_reports.first_nonempty_downloads(downloads)),
            UPDATES,
        )
    except UnreadableFile as error:
        log.warning("%s; loading sound copies instead", error)
        load_feed(
            warehouse,
            _restore_to_new_folder(file_reports.first_valid_downloads(downloads)),
            UPDATES,
        )
    return record_listing(warehouse.raw(UPDATES)).drop("ingestion_ts")


def late_file_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the late-arriving files that daily runs skip and return the corrected articles."""
    warehouse = Warehouse.temporary(spark)
    archive = Dataset(spark, data_dir).feed_files()
    late_file_names = materialize(
        file_reports.file_manifest(archive).filter("late").select("file_name")
    )
    base = _restore_to_new_folder(
        filter_archived_feeds(archive).join(late_file_names, "file_name", "left_anti")
    )

    def refresh_and_read_versions(file_alias: str) -> DataFrame:
        refresh_mirror(base, warehouse, late_files=True, fail_fast=False)
        return warehouse.current.read().select(
            "source_id", col("file_name").alias(file_alias)
        )

    before = materialize(refresh_and_read_versions("before_file"))
    restore_files(archive.join(late_file_names, "file_name", "left_semi"), base)
    joined = before.join(refresh_and_read_versions("after_file"), "source_id", "full")

    before_file = col("before_file")
    after_file = col("after_file")
    change = (
        when(before_file.isNull(), "added")
        .when(after_file.isNull(), "removed")
        .otherwise("replaced")
    )
    corrected = joined.filter(~before_file.eqNullSafe(after_file))
    return corrected.select(
        "source_id", change.alias("change"), before_file, after_file
    )


def articles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count English articles with an abstract per year, after applying all updates and deletes."""
    return file_reports.articles_per_year(_read_feed(spark, data_dir))


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed file with its size, checksum status and whether a daily run would miss it."""
    return file_reports.file_manifest(Dataset(spark, data_dir).feed_files())


def xml_shred_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shred the feed files into one JSON document per record."""
    return shred_xml(_read_feed(spark, data_dir).select("file_name", "content"))


def xml_flatten_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plain text and stripped markup of each title, abstract section and affiliation."""
    return flatten_markup(_read_feed(spark, data_dir).select("file_name", "content"))


def xml_validate_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each download is valid, empty or corrupt."""
    return validate_files(
        Dataset(spark, data_dir)
        .feed_downloads()
        .select("download_id", "file_name", "content")
    )


def record_listing(raw: DataFrame) -> DataFrame:
    """Return raw records with the ``raw_data`` payload replaced by its record type."""
    metadata_columns = raw.drop("content_hash", "raw_data").columns
    return raw.select(
        *metadata_columns, record_type().alias("record_type"), "content_hash"
    )


def _read_feed(spark: SparkSession, data_dir: str, target: str = "all") -> DataFrame:
    return filter_archived_feeds(Dataset(spark, data_dir).feed_files(), target)


def _restore_to_new_folder(files: DataFrame) -> str:
    """Restore ``files`` to a new scratch folder and return its location."""
    base = create_scratch_folder(files.sparkSession, "feeds")
    restore_files(files, base)
    return base


def _replay_daily_arrivals(files: DataFrame, base: str) -> Iterator[dt.date]:
    """Restore ``files`` to ``base`` by arrival date, yielding each date after its files are written."""
    arrival_date = to_date("modified_at")
    for day in sorted(
        row[0] for row in files.select(arrival_date).distinct().collect()
    ):
        restore_files(files.filter(arrival_date == day), base)
        yield day
