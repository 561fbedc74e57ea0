"""Hand-computed expected results for the ties, nulls and boundary cases in ``support/worked_tables.py``."""

import datetime as dt
import math
import uuid

from citelake.queries import history, literature, models, streams
from tests.support.catalog import parametrize_queries
from tests.support.compare import assert_same_rows
from tests.support.worked_tables import AFTER, BEFORE, T

MAY_14, MAY_15, MAY_16 = (dt.date(2025, 5, day) for day in (14, 15, 16))

EXPECTED_ROWS = {
    history.citation_version_history: [
        ("7", 1, "f1", BEFORE, "7 in f1", "delete", "f2", False),
        ("7", 2, "f2", T, "7 in f2", None, None, True),
        ("007", 1, "f10", AFTER, "007 in f10", "delete", "f2", False),
        ("8", 1, "f1", BEFORE, "8 in f1", "delete", "f3", False),
        ("9", 1, "f1", BEFORE, "9 in f1", None, None, True),
        ("10", 1, "f3", AFTER, "10 in f3", None, None, True),
    ],
    history.mirror_as_of: [
        ("7", "7 in f2", "f2", T, "same"),
        ("8", "8 in f1", "f1", BEFORE, "deleted"),
        ("9", "9 in f1", "f1", BEFORE, "same"),
    ],
    history.file_effect_summary: [
        ("f1", 3, 0, 0, 0, 3),
        ("f10", 1, 0, 0, 0, 4),
        ("f2", 0, 1, 1, 0, 3),
        ("f3", 1, 0, 1, 0, 3),
    ],
    history.deletion_ledger: [
        ("7", 1, "f2", "f2", "7 in f1", "f2"),
        ("007", 1, "f2", "f2", "007 in f10", None),
        ("8", 1, "f3", "f3", "8 in f1", None),
    ],
    history.incremental_drift_audit: [("007", "resurrected", "f2", "f10")],
    history.watermark_gap_audit: [
        ("7", "stale", "f2", "f1", T),
        ("007", "undeleted", "f2", "f1", T),
        ("9", "missing", "f1", None, T),
    ],
    history.release_diff: [
        ("2", "changed", "title,languages", "b", "u1"),
        ("3", "removed", None, "b", None),
        ("4", "added", None, None, "u1"),
        ("5", "added", None, None, "u2"),
    ],
    history.reissue_summary: [("u1", 0, 1, 1, 1), ("u2", 1, 0, 0, 1)],
    history.bronze_load_audit: [
        ("baseline", "b", 3, 0, 0, 0, MAY_14, MAY_14),
        ("updates", "u1", 4, 0, 0, 0, MAY_15, MAY_15),
        ("updates", "u2", 1, 2, 2, 1, MAY_15, MAY_16),
    ],
    history.shared_dois: [
        ("7", "10.1/a", 3, "007", True),
        ("007", "10.1/a", 3, "007", True),
        ("8", "10.1/a", 3, "007", False),
    ],
    models.merge_change_batch: [
        ("7", None, "f1", 1.0, "kept"),
        ("007", "007 in f10", "f10", AFTER, "updated"),
        ("10", "10 in f3", "f3", AFTER, "inserted"),
    ],
    literature.author_profiles: [
        ("Lind||", 2, 1, 2, 2001, 2005, "North"),
        ("Okafor||", 2, 1, 1, 2001, 2001, None),
    ],
    literature.author_affiliation_moves: [("Lind||", 2005, 2001, "North", "South")],
    literature.heading_experts: [("D1", 1, "Lind||", 2), ("D1", 2, "Okafor||", 1)],
    literature.author_id_collisions: [
        ("Lind||", str(uuid.uuid5(uuid.NAMESPACE_DNS, "Lind||")), 2, 3, 3, 2)
    ],
    literature.abstract_search: [
        (1, "007", math.log(1.2) * 4.4 / 3.2),
        (2, "7", math.log(1.2)),
    ],
    literature.withdrawn_headings: [("D2", 1, 2001, 0), ("D0", 0, None, 1)],
    streams.stream_drop_redeliveries: [
        *(("f1", 0, pmid, "upsert") for pmid in "789"),
        ("f10", 0, "007", "upsert"),
        ("f2", 0, "7", "delete"),
        ("f2", 0, "007", "delete"),
        ("f2", 1, "7", "upsert"),
        ("f3", 0, "8", "delete"),
        ("f3", 0, "9", "UPSERT"),
        ("f3", 0, "10", "upsert"),
        ("f3", 0, None, "delete"),
    ],
    streams.stream_daily_change_counts: [
        (MAY_14, 4, 0, 0, 0.0, "f1"),
        (MAY_15, 1, 3, 0, 0.75, "f3"),
        (MAY_16, 2, 1, 2, 1 / 3, "f3"),
    ],
    streams.stream_deletion_alerts: [
        ("7", "f2", None, " 10.1/A ", True),
        ("007", "f2", None, "10.1/a", True),
        ("8", "f3", "Chronic", "10.1/a", False),
    ],
}


@parametrize_queries(*EXPECTED_ROWS, on=["worked_dir"])
def test_result_matches_hand_computed_rows(result, query):
    assert_same_rows(result, EXPECTED_ROWS[query])
