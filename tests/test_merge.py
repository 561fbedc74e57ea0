"""Tests for merging batches of changes into the current table."""

from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from citelake.operators.current import current_citations
from citelake.operators.staging import stage_updates
from citelake.plans.merge import refresh_current
from citelake.sources.tables import Table
from citelake.sources.warehouse import Warehouse
from tests.support.builders import (
    delete_document,
    raw_row,
    create_table_df,
    upsert_document,
)
from tests.support.compare import assert_same_rows, column
from tests.support.stops import COMMIT_STEPS, stopped

U, D = upsert_document, delete_document

FILE_EVENTS_STRATEGY = st.lists(
    st.tuples(st.sampled_from([U, U, D]), st.sampled_from("abcd")), max_size=6
)

# Each key is seeded from file f3 at ts 10. Cases list (operation, file, ts) events and the expected version.
MERGE_CASES = {
    "replaced": ([(U, "f4", 20)], ("f4", 20)),
    "replaced last of all": ([(U, "f4", 40)], ("f4", 40)),
    "deleted": ([(D, "f4", 20)], None),
    "deleted twice": ([(D, "f4", 20), (D, "f5", 21)], None),
    "deleted and reinstated": ([(D, "f4", 20), (U, "f4", 21)], ("f4", 21)),
    "deleted below the mark": ([(D, "f4", 9)], ("f3", 10)),
    "deleted at the mark": ([(D, "f4", 10)], ("f3", 10)),
    "replaced just above the mark": ([(U, "f4", 10.000001)], ("f4", 10.000001)),
    "the file breaks a tie in time": ([(D, "f5", 20), (U, "f4", 20)], None),
    "the file outranks time": ([(U, "f5", 20), (D, "f4", 30)], ("f5", 20)),
    "the position breaks a tie in both": ([(U, "f4", 20), (D, "f4", 20)], None),
    "an older file is not compared": ([(U, "f1", 20)], ("f1", 20)),
}


def stage_events(spark, events):
    rows = [
        raw_row(op(pmid), file_name, float(ts), index)
        for index, (op, pmid, file_name, ts) in enumerate(events)
    ]
    return stage_updates(create_table_df(spark, "bronze_updates", rows))


def select_versions(df):
    return df.select("source_id", "file_name", "ingestion_ts")


def test_merge_rules(spark, warehouse):
    history = [(U, pmid, "f3", 10) for pmid in MERGE_CASES]
    refresh_current(warehouse, stage_events(spark, history))
    history += [
        (op, pmid, file_name, ts)
        for pmid, (events, _) in MERGE_CASES.items()
        for op, file_name, ts in events
    ]
    history += [(D, "unknown", "f4", 20), (U, None, "f4", 20)]
    history += [(U, "short-lived", "f4", 20), (D, "short-lived", "f4", 21)]
    expected = [
        (pmid, *version) for pmid, (_, version) in MERGE_CASES.items() if version
    ]

    for _ in ("the batch", "its replay"):
        refresh_current(warehouse, stage_events(spark, history))
        assert_same_rows(select_versions(warehouse.current.read()), expected)

    refresh_current(warehouse, stage_events(spark, history), full_refresh=True)
    assert_same_rows(
        select_versions(warehouse.current.read()),
        select_versions(current_citations(stage_events(spark, history))),
    )


def test_superseded_event_above_current_table_watermark_is_merged_on_next_run(
    spark, warehouse
):
    changes_df = stage_events(spark, [(U, "a", "f5", 20), (D, "a", "f4", 30)])
    refresh_current(warehouse, changes_df)
    assert column(warehouse.current.read(), "source_id") == ["a"]
    refresh_current(warehouse, changes_df)
    assert column(warehouse.current.read(), "source_id") == []


def test_merge_does_not_sample_or_shuffle_unchanged_rows(spark, warehouse, capsys):
    changes_df = stage_events(
        spark,
        [
            *((U, pmid, "f1", 10) for pmid in "abc"),
            (U, "b", "f2", 20),
            (D, "c", "f2", 20),
        ],
    )
    refresh_current(warehouse, changes_df.filter("ingestion_ts = 10"))
    with patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        refresh_current(warehouse, changes_df)

    for (_, written_df), _ in write_spy.call_args_list:
        written_df.explain(extended=True)
    plan_tokens = set(capsys.readouterr().out.split())
    assert "BroadcastHashJoin" in plan_tokens and not plan_tokens & {
        "Exchange",
        "Sort",
        "Union",
    }
    assert_same_rows(
        select_versions(warehouse.current.read()), [("a", "f1", 10), ("b", "f2", 20)]
    )


@pytest.mark.parametrize("step", COMMIT_STEPS)
def test_interrupted_merge_can_be_retried(spark, warehouse, step):
    changes_df = stage_events(
        spark, [(U, "a", "f1", 10), (U, "b", "f2", 20), (U, "c", "f2", 30)]
    )
    refresh_current(warehouse, changes_df.filter("ingestion_ts = 10"))
    with stopped(step):
        refresh_current(warehouse, changes_df)
    assert column(warehouse.current.read(), "source_id") in (["a"], ["a", "b", "c"])

    refresh_current(warehouse, changes_df)

    assert column(warehouse.current.read(), "source_id") == ["a", "b", "c"]


def test_strict_date_validation_applies_only_to_current_versions(spark, warehouse):
    def build_invalid_date_upsert(pmid):
        return U(pmid, Journal={"JournalIssue": {"PubDate": {"Year": "19x7"}}})

    history = [(build_invalid_date_upsert, "a", "f1", 10), (U, "a", "f2", 10)]
    refresh_current(warehouse, stage_events(spark, history), strict=True)
    with pytest.raises(Exception, match="Impossible publication date"):
        refresh_current(
            warehouse,
            stage_events(spark, [*history, (build_invalid_date_upsert, "b", "f3", 20)]),
            strict=True,
        )
    assert column(warehouse.current.read(), "source_id") == ["a"]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(FILE_EVENTS_STRATEGY, min_size=2, max_size=3))
def test_in_order_incremental_merges_match_full_build(spark, files):
    changes_df = stage_events(
        spark,
        [
            (op, pmid, f"f{n}", n)
            for n, events in enumerate(files, 1)
            for op, pmid in events
        ],
    )
    warehouse = Warehouse.temporary(spark)
    for cutoff_ts in range(1, len(files) + 1):
        refresh_current(warehouse, changes_df.filter(col("ingestion_ts") <= cutoff_ts))
    assert_same_rows(
        select_versions(warehouse.current.read()),
        select_versions(current_citations(changes_df)),
    )
