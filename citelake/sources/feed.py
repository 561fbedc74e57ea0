"""Readers for the publisher's two gzipped XML feeds: the yearly baseline and the daily updates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    lit,
    replace,
    split,
    url_decode,
    when,
)

from citelake.sources import filesystem
from citelake.sources.tables import empty_table
from citelake.sources.xml import UnreadableFile

BASELINE = "baseline"
UPDATES = "updates"

# Each feed's folder, relative to the publisher's base folder.
FEED_FOLDERS = {BASELINE: "baseline", UPDATES: "updatefiles"}
FILE_SUFFIX = ".xml.gz"

TARGETS = {BASELINE: (BASELINE,), UPDATES: (UPDATES,), "all": (BASELINE, UPDATES)}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def resolve_feeds(target: str) -> tuple[str, ...]:
    """Return the feeds selected by ``target``, or an empty tuple if it is unknown."""
    return TARGETS.get(target, ())


def feed_for_folder(folder: Column) -> Column:
    """Map ``folder`` to its feed name, or null if it is not a feed folder."""
    return coalesce(
        *(when(folder == name, feed) for feed, name in FEED_FOLDERS.items())
    )


def _file_name() -> Column:
    """Decode the scanned file's name. Spark percent-encodes it but leaves plus signs unescaped."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def _reject_hidden_files(spark: SparkSession, folder: str) -> None:
    for name in filesystem.list_matching(spark, folder, f"[_.]*{FILE_SUFFIX}"):
        raise UnreadableFile(
            f"Cannot read {name}: Spark skips names that start with a dot or an underscore"
        )


def scan_feed(
    spark: SparkSession, base: str, feed: str, file_names: Sequence[str] = ()
) -> DataFrame:
    """Read a feed's files, optionally limited to ``file_names``, as (feed, file_name, content).

    A missing feed folder yields no rows.
    A filter on ``file_name`` is pushed down to the file listing, so excluded files are never opened.
    Spark ignores files whose names start with a dot or an underscore, so such a feed file raises an error.
    """
    folder = filesystem.join(base, FEED_FOLDERS[feed])
    if not filesystem.exists(spark, folder):
        if not filesystem.exists(spark, base):
            raise FileNotFoundError(f"The feeds' base folder does not exist: {base}")
        return empty_table(spark, "feed string, file_name string, content binary")
    _reject_hidden_files(spark, folder)
    paths = [
        filesystem.escape_glob(filesystem.join(folder, name)) for name in file_names
    ] or folder
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{FILE_SUFFIX}")
        .load(paths)
    )
    return files_df.select(lit(feed).alias("feed"), _file_name(), "content")


def select_feeds(spark: SparkSession, base: str, target: str = "all") -> DataFrame:
    """Read the files of all feeds selected by ``target`` as (feed, file_name, content)."""
    empty_df = empty_table(spark, "feed string, file_name string, content binary")
    return reduce(
        DataFrame.unionByName,
        (scan_feed(spark, base, feed) for feed in resolve_feeds(target)),
        empty_df,
    )


def list_files_after(files_df: DataFrame, cursor: str | None) -> list[str]:
    """Return the scan's input file names that sort after ``cursor``, in ascending order.

    Zero-byte files are included, even though the scan produces no rows for them.
    """
    names = (unquote(uri.rpartition("/")[2]) for uri in files_df.inputFiles())
    return sorted(name for name in names if cursor is None or name > cursor)


def stream_feeds(
    spark: SparkSession, base: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream both feeds as (feed, file_name, content), picking up every new file regardless of its age."""
    for folder in FEED_FOLDERS.values():
        _reject_hidden_files(spark, filesystem.join(base, folder))
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(pathGlobFilter=f"*{FILE_SUFFIX}", maxFileAge="36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    files_df = reader.load(
        filesystem.join(base, "{" + ",".join(FEED_FOLDERS.values()) + "}")
    )
    folder = element_at(split("path", "/"), -2)
    return files_df.select(
        feed_for_folder(folder).alias("feed"), _file_name(), "content"
    )
