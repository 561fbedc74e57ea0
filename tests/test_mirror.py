"""End-to-end tests for the mirror pipeline, from feed files to validated tables."""

from functools import partial
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pytest

from citelake import __main__ as command_line
from citelake.operators.current import current_citations
from citelake.operators.marts import author_table, knowledge_table, mesh_table
from citelake.plans.build import BuildOptions, build_warehouse, read_stored_changes
from citelake.plans.checks import MODELS, QualityGateError
from citelake.plans.ingest import read_feed_state, load_feed
from citelake.plans.mirror import refresh_mirror
from citelake.sources.feed import BASELINE, UPDATES
from citelake.sources.keyed import KeyedTable
from citelake.sources.warehouse import Warehouse
from tests.support.builders import citation_xml, delete_xml, headings_xml
from tests.support.compare import assert_same_rows, column
from tests.support.stops import stopped


def read_current_titles(warehouse):
    return dict(warehouse.current.read().select("source_id", "title").collect())


def list_data_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def list_year_partitions(warehouse):
    return sorted(
        path.name.partition("=")[2]
        for path in Path(warehouse.knowledge.path).glob("publication_year=*")
    )


def assert_matches_full_build(warehouse):
    current_df = current_citations(read_stored_changes(warehouse))
    expected_dfs = (
        current_df,
        author_table(current_df),
        mesh_table(current_df),
        knowledge_table(current_df),
    )
    for table, expected_df in zip(warehouse.built_tables().values(), expected_dfs):
        assert sorted(map(str, table.read().collect())) == sorted(
            map(str, expected_df.collect())
        )


def test_baseline_then_updates(spark, warehouse, publisher):
    mesh_citation = citation_xml("1", year="1999", extra=headings_xml("D1", "D2"))
    publisher.baseline("n1", mesh_citation, citation_xml("2"), delete_xml("2"))
    publisher.update(
        "n2",
        delete_xml("1"),
        citation_xml("2", "Revised", year=""),
        citation_xml("3", language="ger"),
    )

    assert refresh_mirror(publisher.base, warehouse, BASELINE) == {
        BASELINE: ["n1.xml.gz"]
    }
    assert read_feed_state(warehouse, UPDATES).cursor is None
    assert list_year_partitions(warehouse) == ["1999", "2020"]
    assert column(warehouse.mesh.read(), "descriptor_ui") == ["D1", "D2"]

    for expected_files in (["n2.xml.gz"], []):
        assert refresh_mirror(publisher.base, warehouse, UPDATES) == {
            UPDATES: expected_files
        }
        assert read_current_titles(warehouse) == {"2": "Revised", "3": "A title"}
        assert column(warehouse.knowledge.read(), "source_id") == ["2"]
        assert list_year_partitions(warehouse) == ["__HIVE_DEFAULT_PARTITION__"]
        assert column(warehouse.authors.read(), "source_id") == ["2", "3"]
        assert warehouse.mesh.read().count() == 0
        assert column(warehouse.check_report(), "passed") == [True] * 20
    assert [
        spark.table(view).count()
        for view in ("stage_baseline", "stage_updates", "change_log")
    ] == [2, 3, 5]


def test_out_of_order_files_do_not_restore_deleted_or_stale_records(
    warehouse, publisher
):
    publisher.update("n5", delete_xml("1"), citation_xml("2", "Newest"))
    refresh_mirror(publisher.base, warehouse, UPDATES)

    publisher.baseline("n1", citation_xml("1"), citation_xml("2"), citation_xml("3"))
    load_feed(warehouse, publisher.base, BASELINE)
    refresh_mirror(publisher.base, warehouse, UPDATES)
    assert read_current_titles(warehouse) == {"2": "Newest", "3": "A title"}

    publisher.update(
        "n4", citation_xml("1"), citation_xml("2"), citation_xml("3", "Late")
    )
    for late_files in (True, False, False):
        refresh_mirror(publisher.base, warehouse, UPDATES, late_files=late_files)
        assert read_current_titles(warehouse) == {"2": "Newest", "3": "Late"}


def test_baseline_supersedes_older_update_and_reruns_write_no_data(
    warehouse, publisher
):
    publisher.baseline("y27n0001", citation_xml("1", "New"), citation_xml("2", "New"))
    publisher.update("y26n1300", citation_xml("1", "Old"), delete_xml("2"))
    refresh_mirror(publisher.base, warehouse)
    files_before = list_data_files(warehouse.root)
    for _ in range(2):
        refresh_mirror(publisher.base, warehouse)
        assert read_current_titles(warehouse) == {"1": "New", "2": "New"}
        assert list_data_files(warehouse.root) == files_before


@pytest.mark.parametrize("names_recorded", [True, False])
def test_late_edge_case_and_same_name_files_match_full_build(
    warehouse, publisher, names_recorded
):
    publisher.update(
        "n5", citation_xml("1"), delete_xml("2", "2", ""), citation_xml("3", "Newest")
    )
    refresh_mirror(publisher.base, warehouse, fail_fast=False)
    if not names_recorded:
        journal = warehouse.journal("builds")
        journal.append(
            {
                key: value
                for key, value in journal.latest().items()
                if key != "last_files"
            }
        )

    publisher.baseline("n5", citation_xml("1", "Loaded later"))
    publisher.update("n3")
    publisher.update(
        "n4", *map(citation_xml, ["", "2", "3", "4"]), citation_xml("4", "Repeated")
    )
    refresh_mirror(publisher.base, warehouse, late_files=True, fail_fast=False)

    assert read_current_titles(warehouse) == {
        "1": "Loaded later",
        "3": "Newest",
        "4": "Repeated",
    }
    assert_matches_full_build(warehouse)


def test_fully_superseded_late_file_has_no_effect_across_reruns(warehouse, publisher):
    publisher.update("n5", delete_xml("1"), citation_xml("2", "New"))
    refresh_mirror(publisher.base, warehouse)
    publisher.update("n4", citation_xml("1", "Retracted"), citation_xml("2", "Old"))
    for late_files in (True, False, False):
        refresh_mirror(publisher.base, warehouse, late_files=late_files)
        assert read_current_titles(warehouse) == {"2": "New"}


@pytest.mark.parametrize("arrival", ["123", "231", "312"])
def test_all_three_file_event_sequences_match_full_build(
    spark, warehouse, publisher, arrival
):
    """Each PMID encodes its operation in each of the three files: upsert (u), delete (d) or no-op (-)."""
    pmids = ["".join(history) for history in product("ud-", repeat=3)]
    for name in arrival:
        ops = {pmid: pmid[int(name) - 1] for pmid in pmids}
        build_revision = partial(
            citation_xml,
            title=name,
            year=f"200{name}",
            extra=headings_xml(*"ABC"[: int(name) - 1]),
        )
        upserts = (
            build_revision(pmid, language="ger" if name == "2" else "eng")
            for pmid in pmids
            if ops[pmid] == "u"
        )
        publisher.update(
            name, *upserts, delete_xml(*(pmid for pmid in pmids if ops[pmid] == "d"))
        )
        refresh_mirror(publisher.base, warehouse, late_files=True)

    assert_matches_full_build(warehouse)


def test_authors_and_mesh_skip_file_pruning_when_batch_touches_every_file(
    spark, tmp_path, publisher
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), articles_per_file=2)
    build_mesh_citation = partial(citation_xml, extra=headings_xml(*"ABCDEFGHIJ"))
    publisher.baseline(
        "n1", *(build_mesh_citation(pmid, year=f"200{pmid}") for pmid in "123456")
    )
    refresh_mirror(publisher.base, warehouse)
    partition_files_before = warehouse.knowledge.files(publication_year=2002)

    upserts = (
        build_mesh_citation("3"),
        citation_xml("3"),
        citation_xml("5", extra=headings_xml("A", "A")),
        build_mesh_citation("7"),
    )
    publisher.update("n2", delete_xml("1", "1", "", "9"), *upserts)
    find_files = KeyedTable._files_to_rewrite
    with patch.object(
        KeyedTable, "_files_to_rewrite", autospec=True, side_effect=find_files
    ) as find_files_spy:
        refresh_mirror(publisher.base, warehouse, fail_fast=False)

    assert [call.args[0] for call in find_files_spy.call_args_list] == [
        warehouse.current,
        warehouse.knowledge,
    ]
    assert warehouse.knowledge.files(publication_year=2002) == partition_files_before
    assert column(warehouse.check_report().filter("NOT passed"), "model") == [
        "change_log",
        "mesh",
        "stage_updates",
    ]
    assert_matches_full_build(warehouse)


def test_daily_run_rewrites_few_files_and_recovers_from_failure_between_tables(
    spark, tmp_path, publisher
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), articles_per_file=2)
    publisher.baseline(
        "n1",
        *(citation_xml(str(pmid), extra=headings_xml("A")) for pmid in range(10, 70)),
    )
    refresh_mirror(publisher.base, warehouse)
    files_before = {
        model: set(table.files()) for model, table in warehouse.built_tables().items()
    }

    publisher.update(
        "n2", delete_xml("69"), citation_xml("70", extra=headings_xml("A"))
    )
    with stopped("write", "warehouse/mesh"):
        refresh_mirror(publisher.base, warehouse)
    refresh_mirror(publisher.base, warehouse)

    for model, table in warehouse.built_tables().items():
        assert (
            len(files_before[model].difference(table.files()))
            == 1
            < len(files_before[model])
        )
        assert column(table.read(), "source_id") == [*map(str, range(10, 69)), "70"]


def test_dry_run_lists_same_files_as_real_run(warehouse, publisher):
    publisher.baseline("n1", citation_xml("1"))
    publisher.update("n5", citation_xml("2"))
    for feed in (BASELINE, UPDATES):
        load_feed(warehouse, publisher.base, feed)
    publisher.update("n4")
    publisher.update("n6", citation_xml("3"))
    expected = {BASELINE: ["n1.xml.gz"], UPDATES: ["n4.xml.gz", "n6.xml.gz"]}
    for dry_run in (True, False):
        assert (
            refresh_mirror(
                publisher.base,
                warehouse,
                dry_run=dry_run,
                new_release=True,
                late_files=True,
            )
            == expected
        )


def test_violations_from_earlier_loads_are_still_reported(warehouse, publisher):
    for name in ("n1", "n2"):
        publisher.update(name, citation_xml(name), delete_xml(""))
        refresh_mirror(publisher.base, warehouse, fail_fast=False)
    with pytest.raises(
        QualityGateError,
        match="stage_updates failed the check not_null on pmid: 2 violations",
    ):
        refresh_mirror(publisher.base, warehouse)

    for _ in range(2):
        build_warehouse(
            warehouse, read_stored_changes(warehouse), BuildOptions(fail_fast=False)
        )
        assert column(warehouse.check_report().filter("NOT passed"), "model") == [
            "change_log",
            "stage_updates",
        ]


def test_register_exposes_all_views_in_new_session_and_picks_up_later_builds(
    spark, warehouse, publisher
):
    views = ["bronze_baseline", "bronze_updates", *MODELS]
    session, row_counts = spark.newSession(), []
    for publish, name in ((publisher.baseline, "1"), (publisher.update, "2")):
        publish(name, citation_xml(name, extra=headings_xml("A", "B")))
        refresh_mirror(publisher.base, warehouse)
        Warehouse(session, warehouse.root).register()
        row_counts.append([session.table(view).count() for view in views])
    assert row_counts == [[1, 0, 1, 0, 1, 1, 1, 2, 1], [1, 1, 1, 1, 2, 2, 2, 4, 2]]


def test_null_key_event_fails_build_before_any_table_is_built(warehouse, publisher):
    publisher.update("n1", citation_xml("1"), delete_xml(""))
    with pytest.raises(
        QualityGateError, match="stage_updates failed the check not_null on pmid"
    ):
        refresh_mirror(publisher.base, warehouse)
    assert not warehouse.current.exists()
    report_df = warehouse.check_report().select("model", "violations")
    assert_same_rows(report_df, [("stage_baseline", 0), ("stage_updates", 1)])


def test_duplicate_heading_blocks_knowledge_table_unless_fail_fast_is_disabled(
    warehouse, publisher
):
    publisher.baseline("n1", citation_xml("1", extra=headings_xml("D1", "D1")))
    with pytest.raises(
        QualityGateError, match="mesh failed the check unique on source_id,mesh_id"
    ):
        refresh_mirror(publisher.base, warehouse)
    assert warehouse.authors.exists() and not Path(warehouse.knowledge.path).exists()

    refresh_mirror(publisher.base, warehouse, fail_fast=False)
    assert column(warehouse.knowledge.read(), "source_id") == ["1"]
    assert column(warehouse.check_report(), "passed") == [False] + [True] * 19


def test_dry_run_or_unknown_target_writes_nothing(warehouse, publisher):
    publisher.baseline("n1", citation_xml("1"))
    assert refresh_mirror(publisher.base, warehouse, dry_run=True) == {
        BASELINE: ["n1.xml.gz"],
        UPDATES: [],
    }
    assert refresh_mirror(publisher.base, warehouse, "everything") == {}
    assert not Path(warehouse.root).exists()


def test_command_line(spark, warehouse, publisher, capsys, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    publisher.baseline("n1", citation_xml("1"), citation_xml("2", language="ger"))
    command_line.main(
        [publisher.base, warehouse.root, "--target", "baseline", "--language", "ger"]
    )
    assert (
        capsys.readouterr().out == "baseline: 1 files loaded (n1.xml.gz to n1.xml.gz)\n"
    )
    assert column(warehouse.knowledge.read(), "source_id") == ["2"]

    publisher.update("n2", citation_xml(""))
    with pytest.raises(SystemExit, match="stage_updates failed"):
        command_line.main([publisher.base, warehouse.root])
