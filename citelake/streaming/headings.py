"""Article counts per subject heading, maintained incrementally from a stream of raw update records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from citelake.functions import citation
from citelake.functions.articles import in_knowledge
from citelake.operators.changes import feed_position
from citelake.operators.current import latest_fields
from citelake.operators.staging import stage_baseline, stage_updates
from citelake.sources.keyed import KeyedTable
from citelake.sources.scratch import Snapshot
from citelake.sources.tables import Table
from citelake.streaming.events import StreamJob

_VERSION_SCHEMA = (
    "struct<position struct<file_name string, ingestion_ts double, record_index bigint>, "
    "headings array<string>, in_knowledge boolean>"
)
_COUNTS_SCHEMA = "descriptor_ui string, articles bigint, in_knowledge bigint"

# The baseline is applied as a batch that precedes the stream's first micro-batch.
_BASELINE_STEP = 0


class HeadingCounts(StreamJob):
    """Count the current articles per heading, and how many of them are in the knowledge table.

    Each batch adds the headings of its new article versions and retracts those of the versions they replace.
    The replacements are recorded before any other write, and each step's counts are derived from that record
    and the previous step, so replaying a batch is idempotent no matter where it was interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"source_id string, latest {_VERSION_SCHEMA}"
        self._articles = KeyedTable(
            spark,
            self._path("articles"),
            schema,
            key="source_id",
            rows_per_file=1_000_000,
        )
        self._replacements = Table(
            spark, self._path("replacements"), f"{schema}, old {_VERSION_SCHEMA}"
        )
        self._counts = Table(spark, self._path("counts"), _COUNTS_SCHEMA)

    def start_from(self, baseline: DataFrame) -> None:
        """Initialize the counts from the raw ``baseline``. This is a no-op if they are already initialized."""
        self._apply(stage_baseline(baseline), _BASELINE_STEP)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda batch, batch_id: self._apply(
                stage_updates(batch), _BASELINE_STEP + 1 + batch_id
            )
        )

    def _apply(self, changes: DataFrame, step: int) -> None:
        """Apply one step. Counts and replacements are overwritten once per step, so their versions track progress."""
        if self._counts.version() > step:
            return
        if self._counts.version() < step:
            raise RuntimeError("Call start_from before the stream is first started.")
        if self._replacements.version() == step:
            self._record_replacements(changes)
        replacements = self._replacements.read()
        self._articles.merge(replacements.drop("old"))
        self._counts.commit(
            _apply_count_deltas(self._counts.read(), replacements), self._counts.files()
        )

    def _record_replacements(self, changes: DataFrame) -> None:
        """Write each newer article version alongside the stored version it replaces. Deletes have no headings."""
        version = struct(
            feed_position().alias("position"),
            citation.heading_codes(col("document")).alias("headings"),
            in_knowledge().alias("in_knowledge"),
        )
        with Snapshot(
            latest_fields(changes, version.alias("latest")).drop("operation")
        ) as latest:
            stored = self._articles.read().join(
                latest.rows.select("source_id"), "source_id", "left_semi"
            )
            joined = latest.rows.join(
                stored.withColumnRenamed("latest", "old"), "source_id", "left"
            )
            newer_versions = joined.filter(
                col("old").isNull() | (col("latest.position") > col("old.position"))
            )
            self._replacements.commit(newer_versions, self._replacements.files())


def _apply_count_deltas(counts: DataFrame, replacements: DataFrame) -> DataFrame:
    for column, sign in (("latest", 1), ("old", -1)):
        deltas = replacements.select(f"{column}.*").select(
            explode("headings").alias("descriptor_ui"),
            lit(sign).alias("articles"),
            (sign * col("in_knowledge").cast("int")).alias("in_knowledge"),
        )
        counts = counts.unionByName(deltas)
    totals = counts.groupBy("descriptor_ui").agg(
        F.sum("articles").alias("articles"), F.sum("in_knowledge").alias("in_knowledge")
    )
    return totals.filter("articles > 0")
