"""Tests for physical plan properties that determine whether a job scales to large inputs."""

import re

import pytest

from citelake.operators.changes import filter_after_watermark
from citelake.operators.current import current_citations
from citelake.queries import feeds, history, literature, models
from citelake.queries.inputs import staged_changes


@pytest.fixture
def plan(spark, odd_dir, capsys):
    def explain(query):
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def get_scanned_fields(plan_text):
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan_text)
        for name in re.findall(r"(\w+):", schema)
    }


def get_shuffled_columns(plan_text):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    return {
        name for columns in exchange_inputs for name in re.findall(r"(\w+)#", columns)
    }


@pytest.mark.parametrize(
    "query", [models.change_log, feeds.xml_shred_documents, history.check_event_rows]
)
def test_row_level_jobs_do_not_shuffle(plan, query):
    assert "Exchange" not in operators(plan(query))


@pytest.mark.parametrize(
    "query", [models.change_log, literature.abstract_sections, history.release_diff]
)
def test_each_raw_table_is_scanned_and_parsed_once(plan, query):
    plan_text = plan(query)
    assert (operators(plan_text).count("Scan"), plan_text.count("from_json")) == (2, 2)


def test_python_udf_runs_once_per_audited_record(plan):
    assert operators(plan(history.content_hash_audit)).count("ArrowEvalPython") == 2


def test_latest_event_per_pmid_applies_window_group_limit_before_shuffle(plan):
    operator_names = operators(plan(history.latest_event_per_pmid))
    assert operator_names.count("Exchange") == 1
    assert operator_names.index("WindowGroupLimit") < operator_names.index("Exchange")


def test_watermark_filter_is_pushed_down_and_only_raw_documents_are_shuffled(plan):
    plan_text = plan(
        lambda spark, data_dir: current_citations(
            filter_after_watermark(staged_changes(spark, data_dir), 5.0)
        )
    )
    assert plan_text.count("GreaterThan(ingestion_ts,5.0)") == 2
    assert get_shuffled_columns(plan_text) == {
        "pmid",
        "operation",
        "file_name",
        "ingestion_ts",
        "record_index",
        "raw_data",
    }


def test_publication_date_audit_prunes_document_columns_before_shuffle(plan):
    assert not get_shuffled_columns(plan(history.publication_date_audit)) & {
        "raw_data",
        "document",
    }


def test_scans_prune_unused_nested_fields(plan):
    assert get_scanned_fields(plan(literature.heading_trend_forecast)) == {
        "pub_year",
        "mesh_terms",
        "descriptor_ui",
    }
    assert not get_scanned_fields(plan(literature.heading_experts)) & {
        "affiliations",
        "qualifiers",
        "abstract_text",
    }
