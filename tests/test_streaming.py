"""Tests for streaming jobs with late data, restarts and replayed batches."""

import os
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from citelake.sources.feed import UPDATES, stream_feeds
from citelake.sources.keyed import KeyedTable
from citelake.sources.tables import Table
from citelake.sources.warehouse import Warehouse
from citelake.streaming.events import CurrentRows, RevisionBursts
from citelake.streaming.headings import HeadingCounts
from citelake.streaming.mirror import land_files, maintain_mirror
from citelake.streaming.replay import run_available_now
from tests.support.builders import (
    citation_xml,
    delete_document,
    delete_xml,
    event_row,
    raw_row,
    create_table_df,
    upsert_document,
)
from tests.support.compare import assert_same_rows, column


def append_and_run(job, table_name, rows):
    """Append ``rows`` to the job's input and run the job from its checkpoint."""
    input_dir = f"{job.folder}-inbox"
    batch_df = create_table_df(job.spark, table_name, rows)
    batch_df.write.mode("append").parquet(input_dir)
    run_available_now(
        job.spark,
        job.writer(job.spark.readStream.schema(batch_df.schema).parquet(input_dir)),
    )


@pytest.fixture
def crash_once_after(monkeypatch):
    """Patch a method to raise after its next call completes, forcing the batch to be replayed."""

    def inject_failure(target, method_name):
        original = getattr(target, method_name)

        def call_then_raise(*args, **kwargs):
            original(*args, **kwargs)
            monkeypatch.setattr(target, method_name, original)
            raise RuntimeError("crashed on purpose")

        monkeypatch.setattr(target, method_name, call_then_raise)
        return pytest.raises(StreamingQueryException, match="crashed on purpose")

    return inject_failure


def test_stale_events_and_replays_leave_current_rows_unchanged(
    spark, tmp_path, crash_once_after
):
    job = CurrentRows(spark, tmp_path / "job")
    with crash_once_after(KeyedTable, "merge"):
        append_and_run(
            job,
            "change_events",
            [
                event_row("kept", "upsert", "f5", 1.0),
                event_row("gone", "delete", "f5", 1.0),
            ],
        )
    append_and_run(
        job,
        "change_events",
        [
            event_row("kept", "delete", "f4", 2.0),
            event_row("gone", "upsert", "f4", 2.0),
        ],
    )
    assert_same_rows(job.result().select("pmid", "file_name"), [("kept", "f5")])


def test_late_event_merges_adjacent_bursts(spark, tmp_path):
    job = RevisionBursts(spark, tmp_path / "job", gap_seconds=10, min_events=2)
    append_and_run(
        job,
        "change_events",
        [event_row("1", "upsert", "f1", ts) for ts in (1.0, 11.0, 31.0, 32.0, 42.5)],
    )
    assert_same_rows(job.result(), [("1", 1.0, 11.0, 2, 0), ("1", 31.0, 32.0, 2, 0)])
    append_and_run(
        job,
        "change_events",
        [event_row("1", "delete", "f0", 21.0), event_row("1", "upsert", "f1", 1.0)],
    )
    assert_same_rows(job.result(), [("1", 1.0, 32.0, 5, 1)])


def test_heading_counts_recover_from_crash_between_table_writes(
    spark, tmp_path, crash_once_after
):
    def build_mesh_document(pmid, *descriptor_ids):
        document = upsert_document(pmid)
        headings = [
            {"DescriptorName": {"@UI": descriptor_id}}
            for descriptor_id in descriptor_ids
        ]
        document["MedlineCitation"]["MeshHeadingList"] = {"MeshHeading": headings}
        return document

    job = HeadingCounts(spark, tmp_path / "job")
    baseline_df = create_table_df(
        spark,
        "bronze_baseline",
        [
            raw_row(build_mesh_document("1", "A", "B")),
            raw_row(build_mesh_document("2", "A", "C")),
        ],
    )
    job.start_from(baseline_df)
    with crash_once_after(KeyedTable, "merge"):
        append_and_run(
            job,
            "bronze_updates",
            [
                raw_row(build_mesh_document("1", "A", "D"), "f5"),
                raw_row(delete_document("2"), "f5"),
            ],
        )
    job.start_from(baseline_df)
    append_and_run(
        job, "bronze_updates", [raw_row(build_mesh_document("2", "E"), "f4", 9.0)]
    )
    assert_same_rows(job.result(), [("A", 1, 0), ("D", 1, 0)])


def test_mirror_handles_replayed_batch_and_late_file(
    spark, warehouse, publisher, crash_once_after
):
    def run_stream():
        run_available_now(
            spark, maintain_mirror(stream_feeds(spark, publisher.base), warehouse)
        )

    publisher.update("n5", delete_xml("1"), citation_xml("2", "Newest"))
    with crash_once_after(Warehouse, "append_raw"):
        run_stream()
    ingested_rows = warehouse.raw(UPDATES).collect()
    publisher.update(
        "n4", citation_xml("1"), citation_xml("2"), citation_xml("3", "Late")
    )
    run_stream()

    assert_same_rows(
        warehouse.raw(UPDATES).filter("file_name = 'n5.xml.gz'"), ingested_rows
    )
    assert_same_rows(
        warehouse.knowledge.read().select("source_id", "title"),
        [("2", "Newest"), ("3", "Late")],
    )


def test_rereads_only_batches_that_may_supersede_late_file(spark, warehouse, publisher):
    def run_and_get_reread_files():
        existing_files = set(warehouse.records.files())
        with patch.object(
            Table, "read", autospec=True, side_effect=Table.read
        ) as read_spy:
            run_available_now(
                spark, maintain_mirror(stream_feeds(spark, publisher.base), warehouse)
            )
        raw_reads = [
            call.args[1]
            for call in read_spy.call_args_list
            if call.args[0] is warehouse.records
        ]
        return (
            existing_files
            if None in raw_reads
            else existing_files.intersection(sum(raw_reads, []))
        )

    publisher.baseline("n1", citation_xml("1"), citation_xml("2"))
    run_and_get_reread_files()
    publisher.update("n5", delete_xml("1"))
    assert run_and_get_reread_files() == set()

    update_files = set(warehouse.records.files(feed=UPDATES))
    publisher.update(
        "n4", citation_xml("1"), citation_xml("2", "Late"), citation_xml("3")
    )
    publisher.update("n6", citation_xml("3", "Newest"))
    assert run_and_get_reread_files() == update_files
    assert_same_rows(
        warehouse.current.read().select("source_id", "title"),
        [("2", "Late"), ("3", "Newest")],
    )


def test_stream_ingests_files_of_any_age_and_fails_on_corrupt_file(
    spark, warehouse, publisher
):
    def run_stream():
        run_available_now(
            spark,
            land_files(
                stream_feeds(spark, publisher.base, max_files_per_batch=1), warehouse
            ),
        )

    publisher.update("n5", citation_xml("1"))
    run_stream()
    publisher.update("n1", citation_xml("1"))
    os.utime(Path(publisher.base, "updatefiles/n1.xml.gz"), (1e9, 1e9))
    # Synthetic corrupt file: the content is not valid gzip.
    publisher.put("updatefiles/n6.xml.gz", b"damaged")
    with pytest.raises(StreamingQueryException, match="Cannot read n6.xml.gz"):
        run_stream()
    assert column(warehouse.raw(UPDATES), "file_name") == ["n1.xml.gz", "n5.xml.gz"]
