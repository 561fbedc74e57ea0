"""Test that a record with very large arrays is processed in linear time. Quadratic behaviour would take minutes."""

import pytest

from citelake.analytics import citations, details
from citelake.operators.staging import stage_updates
from tests.support.builders import raw_row, create_table_df, upsert_document
from tests.support.compare import assert_same_rows

LENGTH = 40_000


@pytest.fixture(scope="module")
def changes(spark):
    ids = [str(n) for n in range(LENGTH)]
    large_doc = upsert_document(
        "long",
        AuthorList={"Author": [{"LastName": n} for n in ids]},
        GrantList={"Grant": [{"Agency": n} for n in ids]},
    )
    references = [
        {"@RefType": ref_type, "PMID": [n]}
        for n in ids
        for ref_type in ("Cites", "RetractionOf")
    ]
    large_doc["MedlineCitation"]["CommentsCorrectionsList"] = {
        "CommentsCorrections": references
    }
    cited_doc = upsert_document("7", AuthorList={"Author": [{"LastName": "1"}]})
    return stage_updates(
        create_table_df(
            spark, "bronze_updates", [raw_row(large_doc), raw_row(cited_doc)]
        )
    )


def test_funders(changes):
    assert_same_rows(
        details.funders(changes).groupBy("fractional_articles").count(),
        [(1 / LENGTH, LENGTH)],
    )


def test_self_citations(changes):
    metrics_df = (
        citations.author_h_index(changes)
        .groupBy("articles", "citations", "self_citations", "h_index")
        .count()
    )
    assert_same_rows(metrics_df, [(2, 1, 1, 1, 1), (1, 0, 0, 0, LENGTH - 1)])


def test_correction_families(changes):
    assert_same_rows(
        citations.correction_families(changes),
        [(pmid, "7", 2, "long", True) for pmid in ("7", "long")],
    )
