"""Tests for in-place warehouse maintenance jobs."""

from pathlib import Path

import pyarrow.parquet as pq

from citelake.operators.current import import_citations
from citelake.operators.marts import knowledge_table
from citelake.operators.staging import with_feed
from citelake.plans import maintenance
from citelake.sources.feed import UPDATES
from tests.support.builders import (
    article_row,
    event_row,
    create_df,
    raw_row,
    create_table_df,
    upsert_document,
)
from tests.support.compare import assert_same_rows, column
from tests.support.stops import COMMIT_STEPS, stopped


def articles(spark, years, **overrides):
    fields = {"abstract_text": "Text", "languages": ["eng"], **overrides}
    rows = [
        article_row(pmid, ["Lind"], ["D1"], pub_year=year, **fields)
        for pmid, year in years.items()
    ]
    return create_table_df(spark, "stored_citations", rows)


def list_data_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_purge_removes_articles_from_all_data_files(spark, warehouse):
    maintenance.import_mirror(
        warehouse, articles(spark, {"1": "2001", "2": "2001", "3": None, "4": "2004"})
    )
    events = [event_row(pmid, "delete", "f2", 2.0) for pmid in "1349"] + [
        event_row("4", "upsert", "f3", 2.0)
    ]

    purged_df = maintenance.purge_withdrawn(
        warehouse, create_table_df(spark, "change_events", events)
    )

    assert column(purged_df, "source_id") == ["1", "3"]
    for table in ("current", "knowledge", "authors", "mesh"):
        files = map(pq.ParquetFile, list_data_files(warehouse.path(table)))
        stored_pmids = [
            pmid for file in files for pmid in file.read()["source_id"].to_pylist()
        ]
        assert sorted(stored_pmids) == ["2", "4"]


def test_only_changed_year_partitions_are_rewritten(spark, warehouse):
    maintenance.import_mirror(
        warehouse, articles(spark, {"1": "2001", "2": "2002", "3": None, "4": "2004"})
    )
    files_before = list_data_files(warehouse.knowledge.path)
    warehouse.current.merge(
        import_citations(articles(spark, {"2": "2003", "3": None}, file_name="f2"))
    )
    warehouse.current.delete(create_df(spark, "source_id string", [("4",)]))

    summary_df = maintenance.refresh_knowledge_years(warehouse)

    expected = [(2001, False), (2002, True), (2003, True), (2004, True), (None, True)]
    assert_same_rows(summary_df.select("publication_year", "rewritten"), expected)
    assert [
        path.parents[1].name
        for path in files_before & list_data_files(warehouse.knowledge.path)
    ] == ["publication_year=2001"]
    assert len(list(Path(warehouse.knowledge.path).glob("publication_year=*"))) == 3
    columns = ["source_id", "publication_year", "file_name"]
    rebuilt_df = knowledge_table(warehouse.current.read())
    assert_same_rows(
        warehouse.knowledge.read().select(columns), rebuilt_df.select(columns)
    )


def test_compaction_keeps_latest_record_and_skips_loads_without_duplicates(
    spark, warehouse
):
    old, new, other = (upsert_document(pmid) for pmid in ("old", "new", "other"))
    loads = {
        "first": [raw_row(old, "f1", 1.0)],
        "again": [
            raw_row(new, "f1", 2.0),
            raw_row(new, "f1", 2.0),
            raw_row(new, "f1", 2.0, 1),
        ],
        "clean": [raw_row(other, "f2", 3.0)],
    }
    for load_id, rows in loads.items():
        warehouse.append_raw(
            with_feed(create_table_df(spark, "bronze_updates", rows), UPDATES), load_id
        )
    files_before = set(warehouse.records.files())

    for step in COMMIT_STEPS:
        with stopped(step):
            maintenance.compact_raw(warehouse)
        assert (
            sum(column(maintenance.read_raw_with_copy_counts(warehouse), "copies")) == 5
        )
    maintenance.compact_raw(warehouse)

    expected = [
        {**row, "copies": copies}
        for row, copies in zip(loads["again"][1:] + loads["clean"], (3, 1, 1))
    ]
    assert_same_rows(
        maintenance.read_raw_with_copy_counts(warehouse).drop("feed", "load"), expected
    )
    assert {
        file.split("/")[1]
        for file in files_before.intersection(warehouse.records.files())
    } == {"load=clean"}
