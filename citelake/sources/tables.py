"""Parquet tables with atomic commits.

A write adds new files alongside the existing ones in ``version=ID`` folders, then commits one journal entry listing
the table's active files. A job can therefore read the table it is writing, and an interrupted write leaves either
the old version or the new one.

The library deletes only files written by the running application. Replaced files from earlier applications are
no longer read, and are listed by :meth:`Table.superseded` for their owner to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from citelake.schemas import parsed
from citelake.session import defaults
from citelake.sources import filesystem

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Listing up to this many files on the driver is faster than launching a Spark job.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512"
}

# Files and folders created by this application, keyed by table path.
_made: dict[str, set[str]] = {}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) LIMIT 0"
    )


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a plain Parquet folder with exactly the columns of ``schema``. A missing folder yields no rows."""
    if not filesystem.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(parsed(schema).names)


def _with_parent_folders(files: Collection[str]) -> set[str]:
    return {
        path for file in files for path in accumulate(file.split("/"), filesystem.join)
    }


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``, with one folder level for each column in ``partition_by``."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    rows_per_file: int = 0

    def __post_init__(self) -> None:
        if self.partition_by and not set(self.partition_by) <= set(
            parsed(self.schema).names
        ):
            raise ValueError(
                f"A table can partition by its own columns only, not by {self.partition_by}."
            )

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._journal().last_number()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def files(self, **partition_values: object) -> list[str]:
        """List the active files relative to the table folder, optionally filtered by partition values."""
        folders = {
            f"{name}={_NULL_PARTITION if value is None else value}"
            for name, value in partition_values.items()
        }
        return [
            file
            for file in self._journal().latest() or []
            if folders <= set(map(unquote, file.split("/")))
        ]

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``files``."""
        paths = [
            filesystem.escape_glob(self._absolute(file))
            for file in (self.files() if files is None else files)
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        with defaults(self.spark, _DRIVER_LISTING_SETTINGS):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return df.select(parsed(self.schema).names)

    def commit(
        self, df: DataFrame | None, replaced_files: Collection[str] = ()
    ) -> None:
        """Atomically append ``df`` and remove ``replaced_files`` from the table."""
        self.commit_parts([] if df is None else [df], replaced_files)

    def commit_parts(
        self, dfs: Collection[DataFrame], replaced_files: Collection[str] = ()
    ) -> None:
        """Like :meth:`commit`, for several DataFrames. Each is written separately, as Spark would sort their union."""
        current_files = self.files()
        if (
            not current_files
            and self._list("[^_.]*")
            and not (self.exists() or self._data_files("*"))
        ):
            raise FileExistsError(
                f"{self.path} holds data that citelake did not write, so it is left alone."
            )
        added_files = [file for df in dfs for file in self._write(df)]
        active_files = {*current_files, *added_files}.difference(replaced_files)
        self._journal().append(sorted(active_files))
        self._remove_own_leftovers(active_files)

    def superseded(self) -> list[str]:
        """Return the paths of data files that were replaced or never committed."""
        return sorted(
            map(self._absolute, set(self._data_files("*")).difference(self.files()))
        )

    def _write(self, df: DataFrame) -> list[str]:
        version = f"v{uuid.uuid4().hex}"
        levels = range(1, len(self.partition_by) + 1)
        existing_folders = {
            folder for level in levels for folder in self._list(*["*=*"] * level)
        }
        writer = (
            df.to(parsed(self.schema))
            .withColumn("version", lit(version))
            .write.mode("append")
        )
        writer = writer.option("maxRecordsPerFile", self.rows_per_file).partitionBy(
            *self.partition_by, "version"
        )
        writer.parquet(self.path)
        files = self._data_files(version)
        _made.setdefault(self.path, set()).update(
            _with_parent_folders(files) - existing_folders
        )
        return files

    def _remove_own_leftovers(self, active_files: set[str]) -> None:
        created_paths = _made.get(self.path, set())
        for path in sorted(
            created_paths - _with_parent_folders(active_files), reverse=True
        ):
            if path.endswith(".parquet") or not filesystem.list_matching(
                self.spark, self._absolute(path), "*"
            ):
                file_system, hadoop_path = filesystem.resolve_path(
                    self.spark, self._absolute(path)
                )
                file_system.delete(hadoop_path, False)
                created_paths.remove(path)

    def _data_files(self, version: str) -> list[str]:
        return self._list(
            *(f"{name}=*" for name in self.partition_by),
            f"version={version}",
            "*.parquet",
        )

    def _list(self, *patterns: str) -> list[str]:
        return filesystem.list_matching(self.spark, self.path, *patterns)

    def _absolute(self, file: str) -> str:
        return filesystem.join(self.path, file)

    def _journal(self) -> filesystem.Journal:
        return filesystem.Journal(self.spark, self._absolute("_files"))
