"""Incrementally load a feed's new files into its raw table."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from citelake.operators.shred import reading_files, shred_xml
from citelake.operators.staging import to_raw_records
from citelake.sources import filesystem
from citelake.sources.feed import BASELINE, FEED_FOLDERS, list_files_after, scan_feed
from citelake.sources.warehouse import Warehouse
from citelake.sources.xml import XmlOptions

log = logging.getLogger(__name__)

# Name prefix for loads whose files all sort after the cursor.
IN_ORDER_LOAD = "batch"

# Minimum increment between load timestamps, in seconds. Keeps them increasing if the clock stalls or is set back.
_LOAD_TIME_STEP = 0.001


@dataclass(frozen=True)
class FeedState:
    """Ingestion checkpoint for a feed. The full state history lists every file loaded from that feed.

    ``cursor`` is the maximum file name loaded in this ``release``. ``files`` and ``ingestion_ts`` describe the last
    load. ``open_loads`` lists loads that were started but never confirmed; the next load replaces them.
    """

    cursor: str | None = None
    release: int = 0
    files: Sequence[str] = ()
    ingestion_ts: float = 0.0
    open_loads: Sequence[str] = ()


def read_feed_state(warehouse: Warehouse, feed: str) -> FeedState:
    """Read the latest saved state of a feed."""
    return FeedState(**(warehouse.journal(f"{feed}_cursor").latest() or {}))


def pending_files(warehouse: Warehouse, base_path: str, feed: str) -> list[str]:
    """Return the names of the files that the next load of ``feed`` would read."""
    return list_files_after(
        scan_feed(warehouse.spark, base_path, feed),
        read_feed_state(warehouse, feed).cursor,
    )


def pending_late_files(warehouse: Warehouse, base_path: str, feed: str) -> list[str]:
    """Return the names of late-arriving files: those at or before the cursor that have not been loaded."""
    spark = warehouse.spark
    state = read_feed_state(warehouse, feed)
    if state.cursor is None:
        return []
    candidates = [
        (name,)
        for name in list_files_after(scan_feed(spark, base_path, feed), None)
        if name <= state.cursor
    ]
    history_path = filesystem.escape_glob(warehouse.journal(f"{feed}_cursor").folder)
    history_df = spark.read.schema("release int, files array<string>").json(
        history_path
    )
    loaded_df = history_df.filter(col("release") == state.release).select(
        explode("files").alias("name")
    )
    return sorted(
        row.name
        for row in spark.createDataFrame(candidates, "name string")
        .subtract(loaded_df)
        .collect()
    )


def load_feed(
    warehouse: Warehouse,
    base_path: str,
    feed: str,
    *,
    max_files: int | None = None,
    files_per_load: int | None = None,
    now: float | None = None,
    xml_options: XmlOptions = XmlOptions(),
) -> list[str]:
    """Append records from the files after the feed's cursor, advance the cursor, and return the file names.

    The load is atomic: a corrupt file raises ``UnreadableFile`` and leaves the rows and cursor unchanged.
    With ``files_per_load`` it commits in batches of that size instead, so an interruption loses at most one batch.
    Late-arriving files, whose names sort before the cursor, are skipped. ``max_files`` limits the load to that many
    files in name order, and the next load resumes from there. ``now`` overrides the clock for backfills.

    A baseline without a cursor is a new release, so its table is truncated first. Updates are always retained.
    """
    cursor = read_feed_state(warehouse, feed).cursor
    files_df = scan_feed(warehouse.spark, base_path, feed)
    file_names = list_files_after(files_df, cursor)[:max_files]
    if (
        feed == BASELINE
        and cursor is None
        and (stale_files := warehouse.records.files(feed=BASELINE))
    ):
        warehouse.records.commit(None, stale_files)
    batch_size = files_per_load or len(file_names) or 1
    for start in range(0, len(file_names), batch_size):
        batch_names = file_names[start : start + batch_size]
        batch_df = files_df.filter(
            files_df["file_name"].between(batch_names[0], batch_names[-1])
        )
        _commit_load(
            warehouse,
            feed,
            IN_ORDER_LOAD,
            shred_xml(batch_df, xml_options),
            batch_names,
            now,
        )
    return file_names


def load_late_files(
    warehouse: Warehouse,
    base_path: str,
    feed: str,
    xml_options: XmlOptions = XmlOptions(),
) -> list[str]:
    """Load the :func:`pending_late_files`, and return their names."""
    if file_names := pending_late_files(warehouse, base_path, feed):
        _commit_load(
            warehouse,
            feed,
            "late",
            shred_xml(
                scan_feed(warehouse.spark, base_path, feed, file_names), xml_options
            ),
            file_names,
        )
    return file_names


def start_new_release(warehouse: Warehouse) -> None:
    """Reset the baseline's cursor, so that the next load replaces the stored baseline."""
    state = read_feed_state(warehouse, BASELINE)
    _save_state(
        warehouse,
        BASELINE,
        FeedState(release=state.release + 1, ingestion_ts=state.ingestion_ts),
    )


def _commit_load(
    warehouse: Warehouse,
    feed: str,
    load_type: str,
    records_df: DataFrame,
    file_names: list[str],
    now: float | None = None,
) -> None:
    state = read_feed_state(warehouse, feed)
    load_id = f"{load_type}-{uuid.uuid4().hex}"
    last_ingestion_ts = max(
        read_feed_state(warehouse, feed_name).ingestion_ts for feed_name in FEED_FOLDERS
    )
    ingestion_ts = max(
        time.time() if now is None else now, last_ingestion_ts + _LOAD_TIME_STEP
    )
    _save_state(
        warehouse,
        feed,
        replace(state, files=(), open_loads=[*state.open_loads, load_id]),
    )
    with reading_files():
        warehouse.append_raw(
            to_raw_records(records_df, ingestion_ts), load_id, state.open_loads
        )
    _save_state(
        warehouse,
        feed,
        FeedState(
            max(state.cursor or "", file_names[-1]),
            state.release,
            file_names,
            ingestion_ts,
        ),
    )
    log.info("Loaded %d %s files, up to %s", len(file_names), feed, file_names[-1])


def _save_state(warehouse: Warehouse, feed: str, state: FeedState) -> None:
    warehouse.journal(f"{feed}_cursor").append(asdict(state))
