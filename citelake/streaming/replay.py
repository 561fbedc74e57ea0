"""Replay historical data through a streaming job, for example to backfill it.

The history is delivered in chunks, in its original arrival order. The job is started for each chunk and
stops when it has caught up, so every chunk after the first restarts the job from its checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from citelake.functions.dates import SECONDS_PER_DAY, utc_day
from citelake.session import defaults
from citelake.sources.archive import restore_files
from citelake.sources.feed import stream_feeds
from citelake.sources.scratch import create_scratch_folder

WriterFactory = Callable[[DataFrame], DataStreamWriter]

# State grows with the data, so keep it on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming query copies the session config at startup, so queries must start one at a time.
_start_lock = Lock()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a streaming job until it has processed all currently available input.

    Adaptive query execution tunes neither state store partitions nor the per-batch file listing job,
    so both default to one task per core unless the session overrides them.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    with defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        with _start_lock, defaults(
            spark, {**STATE_SETTINGS, "spark.sql.shuffle.partitions": parallelism}
        ):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()


def replay_rows(
    df: DataFrame, writer_factory: WriterFactory, max_chunks: int = 3
) -> None:
    """Stream all rows of ``df`` through a job, in order of ``ingestion_ts``."""
    spark = df.sparkSession
    source_dir = create_scratch_folder(spark, "inbox")
    for chunk in _split_by_arrival(df, col("ingestion_ts"), max_chunks):
        chunk.write.mode("append").parquet(source_dir)
        run_available_now(
            spark,
            writer_factory(spark.readStream.schema(df.schema).parquet(source_dir)),
        )


def replay_files(
    archive: DataFrame, writer_factory: WriterFactory, max_chunks: int = 3
) -> None:
    """Stream all archived feed files through a job, in order of ``modified_at``."""
    spark = archive.sparkSession
    source_dir = create_scratch_folder(spark, "feeds")
    for chunk in _split_by_arrival(
        archive, unix_seconds(col("modified_at").cast("timestamp")), max_chunks
    ):
        restore_files(chunk, source_dir)
        run_available_now(spark, writer_factory(stream_feeds(spark, source_dir)))


def _split_by_arrival(
    df: DataFrame, arrival_ts: Column, max_chunks: int
) -> Iterator[DataFrame]:
    """Split ``df`` into at most ``max_chunks`` ranges of whole UTC days by ``arrival_ts`` (epoch seconds)."""
    days = sorted(row[0] for row in df.select(utc_day(arrival_ts)).distinct().collect())
    days_per_chunk = max(math.ceil(len(days) / max_chunks), 1)
    for start in range(0, len(days), days_per_chunk):
        chunk = days[start : start + days_per_chunk]
        yield df.filter(
            (arrival_ts >= chunk[0] * SECONDS_PER_DAY)
            & (arrival_ts < (chunk[-1] + 1) * SECONDS_PER_DAY)
        )
