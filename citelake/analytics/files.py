"""Reports on the publisher's source files and download attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    substring_index,
    to_date,
    when,
)

from citelake.functions.articles import DEFAULT_LANGUAGE, in_knowledge, publication_year
from citelake.functions.text import ascii_lower
from citelake.operators.current import current_fields
from citelake.operators.joins import join_lookup
from citelake.operators.ranking import top_per_group
from citelake.operators.shred import shred_xml, validate_files
from citelake.operators.staging import to_raw_records, stage
from citelake.sources.archive import filter_archived_feeds

CHECKSUM_SUFFIX = ".md5"


def articles_per_year(
    files: DataFrame, language: str | None = DEFAULT_LANGUAGE
) -> DataFrame:
    """Count articles eligible for the knowledge table per year, directly from (feed, file_name, content) rows."""
    records = to_raw_records(
        shred_xml(files.select("feed", "file_name", "content")), ingestion_ts=0.0
    )
    fields = publication_year().alias("publication_year"), in_knowledge(language).alias(
        "kept"
    )
    articles = current_fields(stage(records), *fields)
    return (
        articles.filter("kept")
        .groupBy("publication_year")
        .agg(count("*").alias("articles"))
    )


def file_manifest(archive: DataFrame) -> DataFrame:
    """Return one row per feed file with its size, ``checksum`` status (ok, missing or mismatch) and ``late`` flag.

    A file is late if a name that sorts after it arrived in its folder on an earlier day, moving the cursor past it.
    """
    files = filter_archived_feeds(archive).withColumn(
        "arrived_on", to_date("modified_at")
    )
    prior_days_window = (
        Window.partitionBy("folder")
        .orderBy("arrived_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cursors = (
        files.groupBy("folder", "arrived_on")
        .agg(F.max("file_name").alias("largest"))
        .select(
            "folder",
            "arrived_on",
            F.max("largest").over(prior_days_window).alias("cursor"),
        )
    )
    file_metadata = files.select(
        "folder",
        "file_name",
        "feed",
        "arrived_on",
        length("content").cast("bigint").alias("size_bytes"),
        md5("content").alias("actual"),
        concat("file_name", lit(CHECKSUM_SUFFIX)).alias("checksum_file"),
    )
    joined = join_lookup(file_metadata, cursors, "folder", "arrived_on")
    joined = joined.join(
        _parse_expected_checksums(archive), ["folder", "checksum_file"], "left"
    )
    expected = col("stated")
    checksum_status = (
        when(expected.isNull(), "missing")
        .when(expected == col("actual"), "ok")
        .otherwise("mismatch")
    )
    return joined.select(
        "file_name",
        "feed",
        "size_bytes",
        coalesce(col("cursor") > col("file_name"), lit(False)).alias("late"),
        checksum_status.alias("checksum"),
    )


def _parse_expected_checksums(archive: DataFrame) -> DataFrame:
    digest = substring_index(col("content").cast("string"), "=", -1)
    return archive.filter(col("file_name").endswith(CHECKSUM_SUFFIX)).select(
        "folder",
        col("file_name").alias("checksum_file"),
        ascii_lower(regexp_replace(digest, r"(?U)^\s+|\s+$", "")).alias("stated"),
    )


def first_nonempty_downloads(downloads: DataFrame) -> DataFrame:
    """Return the earliest download with non-null content for each file."""
    return _keep_earliest_per_file(downloads.filter(col("content").isNotNull()))


def first_valid_downloads(downloads: DataFrame) -> DataFrame:
    """Return the earliest download that passes validation for each file. Files with no valid download are omitted."""
    validation_results = validate_files(
        downloads.select("download_id", "file_name", "fetched_at", "content")
    )
    earliest_valid = _keep_earliest_per_file(
        validation_results.filter(col("status") != "rejected")
    )
    return downloads.join(
        earliest_valid.select("download_id"), "download_id", "left_semi"
    )


def _keep_earliest_per_file(downloads: DataFrame) -> DataFrame:
    return top_per_group(
        downloads, ["file_name"], ["fetched_at", "download_id"], 1
    ).drop("rank")
