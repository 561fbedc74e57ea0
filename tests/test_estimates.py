"""Test that sketch-based estimates stay within their error bounds of the exact values."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from citelake.analytics.estimates import most_changed_pmids
from citelake.operators import joins
from citelake.queries import history, literature
from tests.support import plain
from tests.support.builders import read_rows
from tests.support.catalog import parametrize_queries


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


@parametrize_queries(literature.approx_distinct_authors)
def test_distinct_authors(result, data_dir):
    bylines_by_group = defaultdict(list)
    for article in read_rows(data_dir, "stored_citations"):
        year = plain.parse_year(article["pub_year"])
        groups = [("all", "all"), ("year", "unknown" if year is None else str(year))]
        if names := plain.names_of(article):
            for group in groups + [
                ("heading", code) for code in plain.get_heading_codes(article)
            ]:
                bylines_by_group[group].append(names)

    expected = [
        (*group, len(bylines), approx_count(len(set().union(*bylines))))
        for group, bylines in sorted(bylines_by_group.items())
    ]
    assert sorted(map(tuple, result.collect())) == expected


@parametrize_queries(literature.approx_abstract_length_quantiles)
def test_abstract_length_quantiles(result, data_dir):
    lengths_by_year = defaultdict(list)
    for article in read_rows(data_dir, "stored_citations"):
        if article["abstract_text"] is not None:
            lengths_by_year[plain.parse_year(article["pub_year"])].append(
                len(article["abstract_text"])
            )

    rows = result.collect()
    assert len(rows) == len(lengths_by_year)
    for row in rows:
        lengths = sorted(lengths_by_year[row.publication_year])
        assert (row.articles, row.longest) == (len(lengths), lengths[-1])
        for quantile, length in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = range(
                bisect_left(lengths, length) + 1, bisect_right(lengths, length) + 1
            )
            assert any(
                abs(rank - quantile * len(lengths)) <= 0.005 * len(lengths) + 1
                for rank in ranks
            )


def assert_reports_heavy_hitters(rows, exact_counts):
    total = sum(exact_counts.values())
    reported_pmids = {row.pmid for row in rows}
    assert reported_pmids >= {
        pmid for pmid, count in exact_counts.items() if count >= 0.002 * total
    }
    for row in rows:
        assert row.total_events == total
        assert exact_counts[row.pmid] >= 0.001 * total
        assert row.estimated_events == pytest.approx(
            exact_counts[row.pmid], abs=0.001 * total
        )


@parametrize_queries(history.approx_most_changed_pmids)
def test_most_changed_pmids(result, data_dir):
    exact_counts = Counter(
        row["pmid"]
        for row in read_rows(data_dir, "change_events")
        if row["pmid"] is not None
    )
    assert_reports_heavy_hitters(result.collect(), exact_counts)


@pytest.mark.parametrize("fan_in", [2, 1000])
def test_most_changed_pmids_with_more_keys_than_counters(spark, monkeypatch, fan_in):
    monkeypatch.setattr(joins, "FAN_IN", fan_in)
    row_id = col("id")
    pmid = (
        when(row_id % 3 == 0, "hot")
        .when(row_id % 480 == 1, "warm")
        .when(row_id % 1200 == 2, "mild")
    )
    events_df = spark.range(0, 240_000, 1, 6).select(
        pmid.otherwise(row_id.cast("string")).alias("pmid")
    )
    assert_reports_heavy_hitters(
        most_changed_pmids(events_df).collect(),
        Counter(events_df.toArrow()["pmid"].to_pylist()),
    )


@parametrize_queries(history.approx_rolling_changed_articles)
def test_rolling_changed_articles(result, data_dir):
    pmids_by_day = defaultdict(list)
    for event in read_rows(data_dir, "change_events"):
        if event["pmid"] is not None and event["operation"] in ("upsert", "delete"):
            pmids_by_day[
                dt.date(1970, 1, 1) + dt.timedelta(event["ingestion_ts"] // 86_400)
            ].append(event["pmid"])

    def count_distinct(end_date, days):
        return approx_count(
            len(
                {
                    pmid
                    for day, pmids in pmids_by_day.items()
                    if 0 <= (end_date - day).days < days
                    for pmid in pmids
                }
            )
        )

    expected = [
        (
            day,
            len(pmids_by_day[day]),
            *(count_distinct(day, days) for days in (1, 7, 10**6)),
        )
        for day in sorted(pmids_by_day)
    ]
    assert sorted(map(tuple, result.collect())) == expected
