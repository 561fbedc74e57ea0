"""Storage layout for a mirror's tables and job state.

::

    raw/feed=FEED/load=ID/          every record ever loaded, one folder per load
    current/                        one row per live article
    knowledge/publication_year=Y/   articles with an abstract in the configured language
    authors/                        one row per article and author position
    mesh/                           one row per subject heading
    state/                          cursors, build records, check reports and stream checkpoints
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from citelake import schemas
from citelake.operators.staging import change_log, register_staging_views
from citelake.sources import filesystem
from citelake.sources.feed import BASELINE, UPDATES
from citelake.sources.keyed import KeyedTable
from citelake.sources.scratch import create_scratch_folder
from citelake.sources.tables import Table, empty_table

YEAR_COLUMN = "publication_year"


class Warehouse:
    """The tables of one mirror, stored under ``root``. Concurrent writers are not supported.

    ``articles_per_file`` sets the size of newly written files; a full refresh applies it to all files.
    """

    def __init__(
        self, spark: SparkSession, root: str, articles_per_file: int = 50_000
    ) -> None:
        def make_keyed_table(
            name: str, schema: str, rows_per_article: int, *partition_by: str
        ) -> KeyedTable:
            size_options = {
                "rows_per_file": rows_per_article * articles_per_file,
                "rows_per_key": rows_per_article,
            }
            return KeyedTable(
                spark,
                self.path(name),
                schema,
                partition_by,
                key="source_id",
                **size_options,
            )

        self.spark = spark
        self.root = str(root)
        self.records = Table(
            spark, self.path("raw"), schemas.STORED_RECORDS, ("feed", "load")
        )
        self.current = make_keyed_table("current", schemas.CURRENT, 1)
        self.authors = make_keyed_table("authors", schemas.AUTHORS, 10)
        self.mesh = make_keyed_table("mesh", schemas.MESH, 10)
        self.knowledge = make_keyed_table(
            "knowledge", schemas.KNOWLEDGE, 1, YEAR_COLUMN
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def path(self, *names: str) -> str:
        """Return a path under the warehouse root."""
        return filesystem.join(self.root, *names)

    def journal(self, name: str) -> filesystem.Journal:
        """Return the job state journal called ``name``."""
        return filesystem.Journal(self.spark, self.path("state", name))

    def built_tables(self) -> dict[str, KeyedTable]:
        """Return the four derived tables keyed by model name, in build order."""
        return {
            "silver": self.current,
            "authors": self.authors,
            "mesh": self.mesh,
            "knowledge": self.knowledge,
        }

    def raw(self, feed: str) -> DataFrame:
        """Read the raw records of one feed. A feed that was never loaded yields no rows."""
        return self.records.read(self.records.files(feed=feed)).select(
            schemas.parsed(schemas.RAW_RECORDS).names
        )

    def append_raw(
        self, records_df: DataFrame, load_id: str, replaced_load_ids: Iterable[str] = ()
    ) -> None:
        """Append raw records to their ``feed`` partitions, replacing the loads in ``replaced_load_ids``.

        Writing the same ``load_id`` again overwrites that load, so retries are idempotent.
        """
        files = [
            file
            for replaced_id in (load_id, *replaced_load_ids)
            for file in self.records.files(load=replaced_id)
        ]
        self.records.commit(records_df.withColumn("load", lit(load_id)), files)

    def register(self) -> None:
        """Register the current table versions as temporary views. No data is read, built or copied.

        The views are ``bronze_baseline``, ``bronze_updates``, ``stage_baseline``, ``stage_updates``, ``change_log``,
        ``silver``, ``authors``, ``mesh`` and ``knowledge``. Call again after a build to refresh them.
        """
        for feed in (BASELINE, UPDATES):
            self.raw(feed).createOrReplaceTempView(f"bronze_{feed}")
        register_staging_views(change_log(self.raw(BASELINE), self.raw(UPDATES)))
        for name, table in self.built_tables().items():
            table.read().createOrReplaceTempView(name)

    def superseded(self) -> list[str]:
        """List unreferenced data files left by earlier applications. These may still contain purged articles."""
        return [
            path
            for table in (self.records, *self.built_tables().values())
            for path in table.superseded()
        ]

    def check_report(self) -> DataFrame:
        """Read the result of every data quality check run by the last build."""
        path = self.journal("checks").latest_path()
        if path is None:
            return empty_table(self.spark, schemas.CHECK_REPORT)
        return self.spark.read.schema(schemas.CHECK_REPORT).json(
            filesystem.escape_glob(path)
        )
