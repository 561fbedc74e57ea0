"""Tests for staging raw records as change events."""

import pytest

from citelake.operators.staging import keyed_events, with_feed, stage, with_fields
from citelake.queries.inputs import raw_records
from citelake.sources.feed import BASELINE, UPDATES
from tests.support.builders import raw_row, create_table_df
from tests.support.compare import assert_same_rows

# Synthetic raw JSON mapped to the expected events. Most cases are intentionally malformed.
RAW_JSON_CASES = {
    '{"MedlineCitation": {"PMID": [{"#text": "007"}, "8"]}, "_record_type": "citation"}': [
        ("upsert", "007")
    ],
    '{"MedlineCitation": {"PMID": "1"}, "_record_type": "citation"}': [
        ("upsert", None)
    ],
    '{"MedlineCitation": "text", "_record_type": "citation"}': [("upsert", None)],
    '{"MedlineCitation": [{"PMID": ["1"]}], "_record_type": "citation"}': [
        ("upsert", None)
    ],
    '{"MedlineCitation": "", "_record_type": "citation"}': [("upsert", None)],
    '{"_record_type": "citation"}': [("upsert", None)],
    '{"DeleteCitation": [null, {"PMID": ["1", "1", null]}], "_record_type": "delete"}': [
        ("delete", "1"),
        ("delete", "1"),
        ("delete", None),
    ],
    '{"DeleteCitation": {"PMID": ["1"]}, "_record_type": "delete"}': [],
    '{"MedlineCitation": {"PMID": ["1"]}, "_record_type": ["citation"]}': [],
    '{"_record_type": "citation", "MedlineCitation": {"PMID": ["1"], "Article": {"Ar': [],
    '[{"_record_type": "citation"}]': [],
    "{'_record_type': 'citation'}": [],
    "": [],
}


@pytest.mark.parametrize("events_of", [stage, keyed_events])
@pytest.mark.parametrize("feed", [BASELINE, UPDATES])
def test_event_extraction_from_malformed_records(spark, events_of, feed):
    rows = [
        {**raw_row(None, record_index=index), "raw_data": raw_json}
        for index, raw_json in enumerate(RAW_JSON_CASES)
    ]
    events_df = events_of(
        with_feed(create_table_df(spark, "bronze_updates", rows), feed)
    )
    expected = [
        (index, operation, pmid)
        for index, expected_events in enumerate(RAW_JSON_CASES.values())
        for operation, pmid in expected_events
        if operation == "upsert" or feed == UPDATES
    ]
    assert_same_rows(events_df.select("record_index", "operation", "pmid"), expected)


def test_eager_and_deferred_field_extraction_match(spark, odd_dir):
    raw_df = raw_records(spark, odd_dir)
    eager_rows, deferred_rows = (
        events_df.drop("document").collect()
        for events_df in (stage(raw_df), with_fields(keyed_events(raw_df)))
    )
    assert eager_rows == deferred_rows
