"""Streaming jobs over staged events. Each job stores its table and checkpoint under one directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    floor,
    lag,
    lit,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from citelake.functions.articles import in_knowledge
from citelake.functions.dates import SECONDS_PER_DAY, utc_date
from citelake.operators.changes import (
    FEED_ORDER,
    feed_position,
    is_delete,
    is_upsert,
    filter_valid_events,
)
from citelake.sources import filesystem
from citelake.sources.keyed import KeyedTable
from citelake.sources.scratch import Snapshot
from citelake.sources.tables import Table, read_folder


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream that may be heavily skewed towards a single row.

    Unlike aggregation, streaming deduplication has no map-side combine, so all duplicates of a row would be
    shuffled to one task. To limit the skew, each task first deduplicates within its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


class StreamJob(ABC):
    """Base class for streaming jobs that maintain a stored result and resume from a checkpoint on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a checkpointed writer for ``stream``. The caller sets the trigger and starts it."""
        return self._writer(stream).option(
            "checkpointLocation", self._path("checkpoint")
        )

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for the input processed so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter: ...

    def _path(self, *names: str) -> str:
        return filesystem.join(self.folder, *names)


class CurrentRows(StreamJob):
    """Maintain one row per article whose latest event is an upsert, regardless of arrival order.

    The state store holds each article's latest event, including deletes, so stale events have no effect.
    """

    def result(self) -> DataFrame:
        return self._table().read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        latest = (
            filter_valid_events(stream)
            .groupBy("pmid")
            .agg(F.max(feed_position("operation", "title")).alias("event"))
        )
        writer = latest.select("pmid", "event.*").writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch, _: self._table().merge(batch, delete=is_delete())
        )

    def _table(self) -> KeyedTable:
        schema = "pmid string, title string, file_name string, record_index bigint, ingestion_ts double"
        return KeyedTable(
            self.spark, self._path("table"), schema, key="pmid", rows_per_file=1_000_000
        )


class DeduplicatedEvents(StreamJob):
    """Emit each event on first arrival and drop all duplicates, no matter how late they arrive."""

    def result(self) -> DataFrame:
        schema = "file_name string, record_index bigint, pmid string, operation string"
        return read_folder(self.spark, self._path("table"), schema)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        deduplicated = stream.select(
            "file_name", "record_index", "pmid", "operation"
        ).dropDuplicates()
        return deduplicated.writeStream.format("parquet").option(
            "path", self._path("table")
        )


class DailyCounts(StreamJob):
    """Track upsert, delete and invalid event counts, the delete ratio and the max file name per UTC load date."""

    def result(self) -> DataFrame:
        return self._table().read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        has_pmid = col("pmid").isNotNull()
        upserts = count_if(has_pmid & is_upsert())
        deletes = count_if(has_pmid & is_delete())
        daily_counts = stream.groupBy(
            utc_date(col("ingestion_ts")).alias("load_date")
        ).agg(
            upserts.alias("upserts"),
            deletes.alias("deletes"),
            (count("*") - upserts - deletes).alias("invalid"),
            try_divide(deletes, upserts + deletes).alias("delete_share"),
            F.max("file_name").alias("max_file"),
        )
        return daily_counts.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: self._table().merge(batch)
        )

    def _table(self) -> KeyedTable:
        schema = "load_date date, upserts bigint, deletes bigint, invalid bigint, delete_share double, max_file string"
        return KeyedTable(self.spark, self._path("table"), schema, key="load_date")


class RevisionBursts(StreamJob):
    """Sessionize each article's changes into bursts of at least ``min_events`` with no gap over ``gap_seconds``.

    The stream aggregates events per article and time slot. A slot is shorter than the gap, so its events belong
    to one burst, and bursts are computed on read by merging neighbouring slots. A late event only updates its own
    slot, even when it bridges two bursts, and the row count per article is bounded by the number of time slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: float = 2 * SECONDS_PER_DAY,
        min_events: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self.min_events = min_events

    def result(self) -> DataFrame:
        window = Window.partitionBy("pmid").orderBy("first_ts")
        exceeds_gap = col("first_ts") - lag("last_ts").over(window) > self.gap_seconds
        slots = self._slots().read().withColumn("after_pause", exceeds_gap)
        bursts = (
            slots.withColumn("burst", count_if("after_pause").over(window))
            .groupBy("pmid", "burst")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("event_count").alias("event_count"),
                F.sum("deletes").alias("deletes"),
            )
        )
        return bursts.filter(col("event_count") >= self.min_events).drop("burst")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        events = (
            filter_valid_events(stream)
            .select("pmid", "operation", *FEED_ORDER)
            .dropDuplicates()
        )
        slots = events.groupBy(
            "pmid", floor(col("ingestion_ts") / (self.gap_seconds / 2)).alias("slot")
        ).agg(
            F.min("ingestion_ts").alias("first_ts"),
            F.max("ingestion_ts").alias("last_ts"),
            count("*").alias("event_count"),
            count_if(is_delete()).alias("deletes"),
        )
        keyed_slots = slots.withColumn("slot", concat_ws(":", "slot", "pmid"))
        return keyed_slots.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: self._slots().merge(batch)
        )

    def _slots(self) -> KeyedTable:
        """Return the slot table. Keys are time-prefixed, so merging recent events does not rewrite older files."""
        schema = "slot string, pmid string, first_ts double, last_ts double, event_count bigint, deletes bigint"
        return KeyedTable(
            self.spark, self._path("table"), schema, key="slot", rows_per_file=1_000_000
        )


class DeletionAlerts(StreamJob):
    """Emit one alert per article and file when the file deletes an article that ``mirror`` has from an earlier file."""

    def __init__(self, spark: SparkSession, folder: str, mirror: DataFrame) -> None:
        super().__init__(spark, folder)
        self.mirror = mirror

    def result(self) -> DataFrame:
        return self._table().read().drop("batch")

    def _table(self) -> Table:
        schema = "pmid string, file_name string, title string, doi string, in_knowledge boolean, batch bigint"
        return Table(self.spark, self._path("table"), schema, ("batch",))

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        deletes = deduplicate_stream(
            stream.filter(is_delete()).select("pmid", "file_name")
        )
        return deletes.writeStream.foreachBatch(self._alert)

    def _alert(self, batch: DataFrame, batch_id: int) -> None:
        """Write alerts. Materializing the batch gives Spark its size, so a small batch avoids shuffling the mirror."""
        articles = self.mirror.select(
            col("source_id").alias("pmid"),
            col("file_name").alias("stored_file"),
            "title",
            "doi",
            in_knowledge().alias("in_knowledge"),
        )
        with Snapshot(batch) as deletes:
            alerts = deletes.rows.join(articles, "pmid").filter(
                col("file_name") > col("stored_file")
            )
            # Overwrite this batch's partition so that replays are idempotent.
            self._table().commit(
                alerts.withColumn("batch", lit(batch_id)),
                self._table().files(batch=batch_id),
            )
