"""Streaming ingestion of feed files into the mirror.

Progress is tracked as a log of processed files rather than a cursor, so late files with earlier names are loaded too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from citelake.operators.shred import shred_xml
from citelake.operators.staging import to_raw_records
from citelake.plans.build import BuildOptions, update_warehouse
from citelake.sources.warehouse import Warehouse


def land_files(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that appends records from a stream of feed files to the raw tables exactly once."""
    writer = _parse_records(files).writeStream.option(
        "checkpointLocation", warehouse.path("state", "landing_stream")
    )
    return writer.foreachBatch(
        lambda records, batch_id: warehouse.append_raw(records, f"landing-{batch_id}")
    )


def maintain_mirror(
    files: DataFrame, warehouse: Warehouse, options: BuildOptions = BuildOptions()
) -> DataStreamWriter:
    """Ingest each batch of feed files, update the current table, and validate and republish the other tables.

    After every batch the mirror matches a full build, regardless of file arrival order. A batch rewrites only the
    files that contain its PMIDs, and a replayed batch skips the raw append if it was already ingested.
    """

    def process_batch(records: DataFrame, batch_id: int) -> None:
        if not warehouse.records.files(load=f"mirror-{batch_id}"):
            warehouse.append_raw(records, f"mirror-{batch_id}")
        update_warehouse(warehouse, options)

    writer = _parse_records(files).writeStream.option(
        "checkpointLocation", warehouse.path("state", "mirror_stream")
    )
    return writer.foreachBatch(process_batch)


def _parse_records(files: DataFrame) -> DataFrame:
    """Parse feed files into raw records. The batch timestamp is checkpointed, so replays get the same load time."""
    return to_raw_records(shred_xml(files), current_timestamp())
