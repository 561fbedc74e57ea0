"""Unit tests for column expressions."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array_size, col, lit, parse_json, struct

from citelake.functions import articles, citation, dates, documents, identifiers, text
from tests.support.builders import create_df, upsert_document


def evaluate(spark, schema, rows, expression):
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def evaluate_on_nodes(spark, nodes, column_fn):
    return evaluate(
        spark,
        "json string",
        [(json.dumps(node),) for node in nodes],
        column_fn(parse_json("json")),
    )


def evaluate_on_articles(spark, article_nodes, column_fn):
    return evaluate_on_nodes(
        spark, [{"Article": article} for article in article_nodes], column_fn
    )


def test_text_of_returns_string_or_text_key(spark):
    nodes = [
        "007",
        "{}",
        "null",
        "",
        {"#text": "a", "@B": "c"},
        {"@B": "c"},
        None,
        ["a"],
        7,
    ]
    assert evaluate_on_nodes(spark, nodes, documents.text_of) == [
        "007",
        "{}",
        "null",
        "",
        "a",
        None,
        None,
        None,
        None,
    ]


def test_entries_at_wraps_scalars_but_list_at_does_not(spark):
    nodes = [{"a": ["x", None]}, {"a": "x"}, {"a": None}, {}]
    assert evaluate_on_nodes(
        spark, nodes, lambda node: array_size(documents.entries_at(node, "$.a"))
    ) == [2, 1, 1, 0]
    assert evaluate_on_nodes(
        spark, nodes, lambda node: array_size(documents.list_at(node, "$.a"))
    ) == [2, None, None, None]


def test_json_text_is_compact_sorted_and_unescaped(spark):
    nodes = [
        {"a": {"b": "é😀", "#text": 'x"/'}},
        {"a": "null"},
        {"a": [None]},
        {"a": None},
        {},
    ]
    expected = ['{"#text":"x\\"/","b":"é😀"}', '"null"', "[null]", None, None]
    assert (
        evaluate_on_nodes(spark, nodes, lambda node: documents.json_at(node, "$.a"))
        == expected
    )


def test_abstract_text_concatenates_non_empty_sections(spark):
    structured_abstract = [
        {"#text": "One.", "@Label": "AIM"},
        None,
        {"@Label": "X"},
        "Two.",
    ]
    cases = ["Plain", {"#text": "One"}, structured_abstract, [None], None]
    article_nodes = [{"Abstract": {"AbstractText": case}} for case in cases] + [{}]
    assert evaluate_on_articles(spark, article_nodes, citation.abstract_text) == [
        "Plain",
        "One",
        "One. Two.",
        None,
        None,
        None,
    ]


def test_doi_uses_first_elocation_id_of_type_doi(spark):
    pii = {"@EIdType": "pii", "#text": "p"}
    first_doi, second_doi = ({"@EIdType": "doi", "#text": value} for value in "ab")
    cases = [
        [pii, None, "bare", first_doi, second_doi],
        [pii],
        [{"@EIdType": "doi"}, second_doi],
        first_doi,
    ]
    assert evaluate_on_articles(
        spark, [{"ELocationID": case} for case in cases], citation.doi
    ) == ["a", None, None, None]


DATE_CASES = [
    ("2016", "AUG", "9", None, dt.date(2016, 8, 9), 2016, "day"),
    ("2016", "08", None, None, dt.date(2016, 8, 1), 2016, "month"),
    ("2016", "Sept", "9th", None, dt.date(2016, 1, 1), 2016, "year"),
    (None, None, None, "1987 Nov-1988 Feb", dt.date(1987, 1, 1), 1987, "year"),
    ("2016", None, "5", "Autumn 2011", dt.date(2016, 1, 5), 2016, "year"),
    (None, None, None, "undated", dt.date(1900, 1, 1), None, "unknown"),
    (None, "March", "4", None, dt.date(1900, 3, 4), None, "unknown"),
    ("0001", "may", "3", None, dt.date(1, 5, 3), 1, "day"),
    ("2015", "Feb", "29", None, None, 2015, "invalid"),
    ("2015", "99999999999", None, None, None, 2015, "invalid"),
    ("0000", None, None, None, None, 0, "invalid"),
    ("20171", None, None, None, None, 20171, "invalid"),
    ("19x7", None, None, "1987", None, None, "invalid"),
    ("2016\n", None, None, None, None, None, "invalid"),
    ("٢٠١٦", None, None, None, None, None, "invalid"),
]


def test_publication_dates(spark):
    date_parts = dates.year_text(col("y"), col("free")), col("m"), col("d")
    expression = struct(
        dates.publication_date(*date_parts),
        text.digits_to_int(date_parts[0]),
        dates.date_precision(*date_parts),
    )
    actual = evaluate(
        spark, "y string, m string, d string, free string", DATE_CASES, expression
    )
    assert [tuple(row) for row in actual] == [case[4:] for case in DATE_CASES]


def test_strict_publication_date_raises_on_invalid_day(spark):
    strict_date = dates.publication_date(col("y"), lit("Feb"), lit("29"), strict=True)
    assert evaluate(spark, "y string", [("2016",)], strict_date) == [
        dt.date(2016, 2, 29)
    ]
    with pytest.raises(
        PySparkException, match="Impossible publication date: year 2015"
    ):
        evaluate(spark, "y string", [("2015",)], strict_date)


def test_utc_date_rolls_over_at_midnight_utc(spark):
    actual = evaluate(
        spark,
        "ts double",
        [(1_747_267_199.999999,), (1_747_267_200.0,)],
        dates.utc_date(col("ts")),
    )
    assert actual == [dt.date(2025, 5, 14), dt.date(2025, 5, 15)]


def test_uuid5_matches_standard_library(spark):
    names = ["", "||", "Okafor|Ada|A", "Ångström", "😀", *map(str, range(50))]
    actual = evaluate(
        spark,
        "name string",
        [(name,) for name in [*names, None]],
        identifiers.uuid5(col("name")),
    )
    assert actual == [str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names] + [
        None
    ]


def test_content_hash_matches_known_value(spark):
    canonical_json = identifiers.canonical_json(
        upsert_document("42", ArticleTitle="Ångström")
    )
    actual = evaluate(
        spark, "json string", [(canonical_json,)], identifiers.content_hash(col("json"))
    )
    assert actual == ["fbbb17eedf8d3aafc4f69597bf028647"]


@pytest.mark.parametrize(
    "language, expected",
    [("eng", [True] + [False] * 4), ("", [True] * 5), (None, [True] * 5)],
)
def test_language_filter(spark, language, expected):
    rows = [(["ger", "eng"],), (["ENG", "eng "],), ([None],), ([],), (None,)]
    assert (
        evaluate(
            spark, "languages array<string>", rows, articles.has_language(language)
        )
        == expected
    )


def test_words_tokenizes_before_lowercasing(spark):
    rows = [("İx, β2-x² 𝐀_b", " Two\twords "), (None, "")]
    expected = [["i̇x", "β2", "x", "𝐀", "b", "two", "words"], []]
    assert evaluate(spark, "a string, b string", rows, text.words("a", "b")) == expected
