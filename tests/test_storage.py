"""Tests for keyed and partitioned tables, job state and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from citelake.sources import keyed, tables
from citelake.sources.archive import restore_files
from citelake.sources.filesystem import Journal
from citelake.sources.keyed import KeyedTable
from citelake.sources.scratch import (
    Snapshot,
    materialize,
    create_scratch_folder,
    scratch_scope,
    self_cleaning,
)
from citelake.sources.tables import Table
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows
from tests.support.stops import COMMIT_STEPS, stopped

SCHEMA = "key string, value int"
ROWS = [(f"{n:02}", n) for n in range(40)]


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "a [table]"), SCHEMA, key="key", rows_per_file=4
    )
    table.replace(create_df(spark, SCHEMA, ROWS[::-1]))
    return table


@pytest.fixture
def own_scratch(spark, tmp_path):
    """Return a session that uses the test's ``tmp_path`` as its checkpoint directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def list_data_files(table):
    return set(map(str, Path(table.path).rglob("*.parquet")))


def read_keys_by_file(files):
    return sorted(pq.ParquetFile(file).read()["key"].to_pylist() for file in files)


@pytest.mark.parametrize("broadcast_limit", [keyed.MAX_BROADCAST_BYTES, 0])
def test_merge_updates_inserts_and_deletes(spark, table, monkeypatch, broadcast_limit):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_limit)
    table.merge(
        create_df(spark, SCHEMA, [("00", 100), ("new", 5), ("01", -1), ("no", -1)]),
        delete=col("value") < 0,
    )
    assert_same_rows(table.read(), [("00", 100), ("new", 5), *ROWS[2:]])


def test_merge_rewrites_only_files_with_matching_keys(spark, table):
    files_before = list_data_files(table)
    table.merge(create_df(spark, "key string", [("38",), ("39",), ("40",)]))
    assert (len(files_before), len(files_before & list_data_files(table))) == (10, 9)
    assert_same_rows(
        table.read(), [*ROWS[:38], ("38", None), ("39", None), ("40", None)]
    )


@pytest.mark.parametrize("broadcast_limit", [keyed.MAX_BROADCAST_BYTES, 0])
def test_merge_replaces_all_rows_per_key_and_never_matches_null_keys(
    spark, table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_limit)
    unmatched_rows = [(None, 1), ("b", None), ("b", None)]
    batch_rows = [(None, 4), ("", 5), ("a", 6), ("a", 6)]
    table.replace(
        create_df(spark, SCHEMA, [*unmatched_rows, ("", 0), ("a", 2), ("a", 3)])
    )
    for rows in (batch_rows, []):
        table.merge(create_df(spark, SCHEMA, rows))
        assert_same_rows(table.read(), unmatched_rows + batch_rows)


@pytest.mark.parametrize("broadcast_limit", [keyed.MAX_BROADCAST_BYTES, 0])
def test_multi_file_batch_is_range_partitioned(
    spark, table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_limit)
    files_before = list_data_files(table)
    keys = [f"n{5 * n % 12:02}" for n in range(12)]
    table.merge(create_df(spark, "key string", [(key,) for key in keys]))
    assert sum(read_keys_by_file(list_data_files(table) - files_before), []) == sorted(
        keys
    )


def test_overlapping_merges_keep_file_count_bounded(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    table = KeyedTable(session, str(tmp_path / "table"), SCHEMA, key="key")
    for step in range(6):
        table.merge(create_df(session, SCHEMA, ROWS[:: step + 1]))
        assert len(list_data_files(table)) <= 2
    assert_same_rows(table.read(), ROWS)


def test_small_files_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_SMALL_FILES", 2)
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, key="key")
    for row in ROWS[:3]:
        table.merge(create_df(spark, SCHEMA, [row]))
    assert len(list_data_files(table)) == 1
    assert_same_rows(table.read(), ROWS[:3])


def test_table_can_be_emptied_and_repopulated(spark, table):
    table.delete(create_df(spark, SCHEMA, ROWS))
    assert list_data_files(table) == set()
    table.merge(create_df(spark, SCHEMA, ROWS[:1]))
    assert_same_rows(table.read(), ROWS[:1])


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_col = when(col("id") < 999, 0).otherwise(raise_error("stopped"))
    failing_df = spark.range(1000).select(
        col("id").cast("string").alias("key"), failing_col.alias("value")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df.filter("id % 100 = 99"), clustered=True)
    assert_same_rows(table.read(), ROWS)


@pytest.mark.parametrize("step", COMMIT_STEPS)
def test_merge_is_atomic_when_interrupted_at_any_commit_step(spark, table, step):
    batch_df = create_df(spark, SCHEMA, [("00", 7), ("39", -1)])
    merged_rows = [("00", 7), *ROWS[1:39]]
    with stopped(step):
        table.merge(batch_df, delete=col("value") < 0)
    assert_same_rows(table.read(), merged_rows if step == "tidy" else ROWS)
    table.merge(batch_df, delete=col("value") < 0)
    assert_same_rows(table.read(), merged_rows)
    assert table.superseded() == []


def test_superseded_files_from_previous_application_are_listed_but_not_deleted(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "_made", {})
    files_before = list_data_files(table)
    table.delete(create_df(spark, SCHEMA, ROWS))
    assert table.read().count() == 0
    assert set(table.superseded()) == list_data_files(table) == files_before


@pytest.mark.parametrize("column", [None, "", "absent"])
def test_table_rejects_invalid_partition_column(spark, tmp_path, column):
    with pytest.raises(ValueError, match="partition"):
        Table(spark, str(tmp_path / "table"), SCHEMA, (column,))


def test_commit_rejects_directory_with_unmanaged_data(spark, tmp_path):
    create_df(spark, SCHEMA, ROWS[:2]).write.partitionBy("value").parquet(
        str(tmp_path / "theirs")
    )
    with pytest.raises(FileExistsError, match="did not write"):
        Table(spark, str(tmp_path / "theirs"), SCHEMA, ("value",)).commit(
            create_df(spark, SCHEMA, ROWS[5:6])
        )
    assert_same_rows(spark.read.parquet(str(tmp_path / "theirs")), ROWS[:2])


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "state"))
    assert journal.latest() is None
    for number in range(11):
        journal.append({"é": number})
    assert journal.latest() == {"é": 10}


def test_job_removes_intermediate_data_and_scope_removes_result(own_scratch, tmp_path):
    job = self_cleaning(lambda df: materialize(materialize(df)))
    with scratch_scope():
        assert job(own_scratch.range(3)).count() == 3
        assert len(list(tmp_path.iterdir())) == 1
    assert list(tmp_path.iterdir()) == []


def test_snapshots_are_written_to_checkpoint_dir(own_scratch, tmp_path):
    snapshot = Snapshot(own_scratch.range(5), total=F.sum("id"))
    assert (snapshot.count, snapshot.metrics, snapshot.rows.count()) == (
        5,
        {"total": 10},
        5,
    )
    assert list(tmp_path.rglob("*.parquet"))
    snapshot.discard()
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_restore_rejects_path_traversal(spark, tmp_path):
    files_df = create_df(
        spark,
        "folder string, file_name string, content binary",
        [("baseline", "../../outside", b"x")],
    )
    with pytest.raises(Exception, match="Not a plain file or folder name"):
        restore_files(files_df, (tmp_path / "base").as_uri())
