"""Readers for a data folder of exported tables, one ``NAME.parquet`` each, used by the predefined queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citelake import schemas
from citelake.sources import filesystem

# Compressed bytes of documents or text per task: enough to saturate a core, and the minimum worth the task overhead.
_FULL_TASK_BYTES = 32 << 20
_MIN_TASK_BYTES = 64 << 10


@dataclass(frozen=True)
class Dataset:
    """Reader for the Parquet tables in ``folder``."""

    spark: SparkSession
    folder: str

    def feed_files(self) -> DataFrame:
        """Read the archive of the publisher's folders, one row per file."""
        return self._read_spread("feed_files", schemas.FEED_FILES, "file_name")

    def next_release_files(self) -> DataFrame:
        """Read the archive of the publisher's folders for the following year's release."""
        return self._read_spread("next_release_files", schemas.FEED_FILES, "file_name")

    def feed_downloads(self) -> DataFrame:
        """Read the download attempts for update files, one row per attempt."""
        return self._read_spread(
            "feed_downloads", schemas.FEED_DOWNLOADS, "download_id"
        )

    def raw(self, feed: str) -> DataFrame:
        """Read the raw records of one feed, as ingested."""
        return self._read_spread(
            f"bronze_{feed}", schemas.RAW_RECORDS, "file_name", "record_index"
        )

    def citations(self) -> DataFrame:
        """Read the mirror's current articles, one row per article."""
        return self._read("stored_citations", schemas.STORED_CITATIONS)

    def citation_texts(self) -> DataFrame:
        """Read the current articles, repartitioned if needed for CPU-heavy text processing."""
        return self._read_spread(
            "stored_citations", schemas.STORED_CITATIONS, "source_id"
        )

    def change_events(self) -> DataFrame:
        """Read the mirror's staged upserts and deletes."""
        return self._read("change_events", schemas.CHANGE_EVENTS)

    def subject_tree(self) -> DataFrame:
        """Read the subject heading hierarchy, one row per (descriptor, broader descriptor) pair."""
        return self._read("subject_tree", schemas.SUBJECT_TREE)

    def _path(self, name: str) -> str:
        return filesystem.join(self.folder, f"{name}.parquet")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _read_spread(self, name: str, schema: str, *key_cols: str) -> DataFrame:
        return repartition_if_small(
            self._read(name, schema), self._path(name), *key_cols
        )


def repartition_if_small(
    df: DataFrame, path: str, *key_cols: str, min_task_bytes: int = _MIN_TASK_BYTES
) -> DataFrame:
    """Repartition ``df`` to parallelize expensive processing if its table at ``path`` has only a few small files.

    A table that already yields a task for every core is never shuffled.
    """
    num_files, total_bytes = filesystem.disk_usage(df.sparkSession, path)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, total_bytes // min_task_bytes)
    return (
        df.repartition(num_tasks, *key_cols)
        if num_files < num_tasks and total_bytes < num_cores * _FULL_TASK_BYTES
        else df
    )
