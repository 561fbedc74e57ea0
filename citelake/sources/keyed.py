"""A Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    substring_index,
)

from citelake.session import defaults
from citelake.sources.scratch import Snapshot
from citelake.sources.tables import Table

# Size threshold for broadcasting a batch's keys, including a fixed per-key overhead.
MAX_BROADCAST_BYTES = 128 << 20
_KEY_OVERHEAD_BYTES = 64

# A merge compacts a partition's small files (under 10% full) once inserts have left this many.
MAX_SMALL_FILES = 32


class ChangeBatch(Snapshot):
    """Materialized changes for tables that share a key; ``keys`` has a broadcast hint if it is small enough."""

    def __init__(self, df: DataFrame, key: str) -> None:
        super().__init__(
            df,
            key_bytes=F.sum(
                octet_length(col(key).cast("string")) + _KEY_OVERHEAD_BYTES
            ),
        )
        keys_df = self.rows.select(key)
        self.is_small = (self.metrics["key_bytes"] or 0) <= MAX_BROADCAST_BYTES
        self.keys = broadcast(keys_df) if self.is_small else keys_df


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A copy-on-write table that rewrites only the files containing changed keys.

    Each file holds at most ``rows_per_file`` rows, so the file count scales with the data. Rows are clustered by
    key range, so adjacent keys, such as the newest PMIDs, are colocated in a few files. Rows added by a change go to
    separate files; ``rows_per_key`` is the expected number of rows per key.
    """

    key: str
    rows_per_file: int = 50_000
    rows_per_key: int = 1

    def replace(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole table with ``df``.

        Set ``clustered`` to skip the shuffle when ``df`` is already clustered by key range.
        """
        (self.commit if clustered else self.rewrite)(df, self.files())

    def rewrite(self, df: DataFrame, files: Collection[str]) -> None:
        """Replace ``files`` with ``df``, clustered by partition and key."""
        # Opening a file is slow, so use several write tasks even for a small table with many partitions.
        settings = (
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
            if self.partition_by
            else {}
        )
        with defaults(self.spark, settings):
            self.commit(self._clustered(df), files)

    def merge(self, batch: DataFrame, delete: Column | None = None) -> None:
        """Upsert ``batch``, replacing all existing rows for each key it contains.

        Rows matching ``delete`` remove their key without being inserted. Missing columns are stored as null.
        """
        with ChangeBatch(batch, self.key) as changes:
            self.apply(
                changes,
                changes.rows if delete is None else changes.rows.filter(~delete),
            )

    def delete(self, keys_df: DataFrame) -> None:
        """Delete every row whose key is in ``keys_df``; unknown keys are ignored."""
        self.merge(keys_df.select(self.key), delete=lit(True))

    def apply(
        self, changes: ChangeBatch, upserts_df: DataFrame, everywhere: bool = False
    ) -> bool:
        """Atomically delete the existing rows for all keys in ``changes`` and insert ``upserts_df``.

        Unchanged rows are already clustered, so they are copied to new files without a shuffle.
        Return whether every file contained a changed key. Pass the result as ``everywhere`` to a table with
        similar key ranges to skip file pruning and rewrite all of its files.
        """
        if not changes.count:
            return False
        files = self.files()
        touched_files, small_files = (
            (files, []) if everywhere else self._files_to_rewrite(files, changes.keys)
        )
        unchanged_df = self.read(touched_files).join(
            changes.keys, self.key, "left_anti"
        )
        append_df = upserts_df.to(unchanged_df.schema)
        if small_files:
            append_df = self.read(small_files).unionByName(append_df)
        if self.partition_by or not changes.is_small:
            # Writing new rows separately would add a file to every partition; a shuffle join breaks key clustering.
            self.rewrite(
                unchanged_df.unionByName(append_df), touched_files + small_files
            )
        else:
            # A batch that fits in one file is already a single key range and needs no clustering.
            if small_files or changes.count * self.rows_per_key > self.rows_per_file:
                append_df = self._clustered(append_df)
            self.commit_parts(
                [append_df, unchanged_df] if touched_files else [append_df],
                touched_files + small_files,
            )
        return len(touched_files) == len(files) > 0

    def _clustered(self, df: DataFrame) -> DataFrame:
        # Rebalancing splits a large partition along its input's key ranges and avoids a key-sampling pass.
        repartitioned_df = (
            df.hint("rebalance", *self.partition_by)
            if self.partition_by
            else df.repartitionByRange(self.key)
        )
        return repartitioned_df.sortWithinPartitions(*self.partition_by, self.key)

    def _files_to_rewrite(
        self, files: list[str], keys_df: DataFrame
    ) -> tuple[list[str], list[str]]:
        """Return the files matching ``keys_df`` and the small files due for compaction, reading only the key column."""
        if not files:
            return [], []
        file_col = substring_index(
            "_metadata.file_path", "/", -len(self.partition_by) - 2
        ).alias("file")
        file_keys_df = (
            self.read(files)
            .select(self.key, file_col)
            .join(keys_df.withColumn("hit", lit(1)), self.key, "left")
        )
        touched_files, small_files_by_partition = [], {}
        for path, row_count, match_count in (
            file_keys_df.groupBy("file").agg(count("*"), count("hit")).collect()
        ):
            if match_count:
                touched_files.append(unquote(path))
            elif 10 * row_count < self.rows_per_file:
                small_files_by_partition.setdefault(
                    path.partition("version=")[0], []
                ).append(unquote(path))
        return touched_files, [
            path
            for paths in small_files_by_partition.values()
            if len(paths) >= MAX_SMALL_FILES
            for path in paths
        ]
