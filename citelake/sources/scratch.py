"""Intermediate tables stored in the shared folder configured by ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the optimizer
accurate size statistics. It is deleted when the innermost :func:`scratch_scope` exits, or on application exit
if no scope is active.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from citelake.session import defaults
from citelake.sources import filesystem

# Once a step is materialized, its shuffle files are never read again.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[dict[str, SparkSession] | None] = ContextVar(
    "scratch_scope", default=None
)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return filesystem.join(spark.conf.get("spark.sql.warehouse.dir"), "scratch")


def _register_for_cleanup(spark: SparkSession, folder: str) -> None:
    if (folders := _scope.get()) is not None:
        folders[folder] = spark


def _remove(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = filesystem.resolve_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared scratch space and return its path."""
    path = filesystem.join(
        _shared_root(spark), f"citelake-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = filesystem.resolve_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _register_for_cleanup(spark, hadoop_path.toString())
    return hadoop_path.toString()


@contextmanager
def scratch_scope() -> Iterator[dict[str, SparkSession]]:
    """On exit, delete all scratch folders this thread created in the block. Consume results before exiting."""
    folders: dict[str, SparkSession] = {}
    token = _scope.set(folders)
    try:
        yield folders
    finally:
        _scope.reset(token)
        for folder, spark in folders.items():
            _remove(spark, folder)


class Snapshot:
    """A DataFrame materialized to a scratch table.

    ``count`` and the aggregates in ``metrics`` are collected during the write, without an extra pass.
    When used as a context manager, the table is deleted on exit.
    """

    def __init__(self, df: DataFrame, **metrics: Column) -> None:
        spark = df.sparkSession
        self._folder = create_scratch_folder(spark, "table")
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        observed_df = df.observe(observation, count("*").alias("count"), *metric_cols)
        observed_df.write.mode("append").parquet(self._folder)
        self.rows: DataFrame = spark.read.schema(df.schema).parquet(self._folder)
        self.metrics: dict[str, Any] = observation.get
        self.count: int = self.metrics.pop("count")

    def __enter__(self) -> Snapshot:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete this snapshot's scratch folder. Call only once ``rows`` is no longer needed."""
        _remove(self.rows.sparkSession, self._folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it can be reused without recomputation."""
    return Snapshot(df).rows


def self_cleaning(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to materialize its result and clean up intermediate tables and shuffle files."""

    @functools.wraps(job)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_scope() as folders, defaults(
            df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS
        ):
            result = Snapshot(job(df, *args, **kwargs))
            del folders[result._folder]
        _register_for_cleanup(df.sparkSession, result._folder)
        return result.rows

    return wrapper
