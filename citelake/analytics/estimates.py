"""Single-pass approximate aggregations that shuffle only fixed-size, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    lit,
    percentile_approx,
    posexplode_outer,
    struct,
    transform,
    unix_date,
    xxhash64,
)

from citelake.functions.articles import (
    author_set,
    has_abstract,
    heading_set,
    publication_year,
)
from citelake.functions.dates import utc_date
from citelake.operators.changes import filter_valid_events
from citelake.operators.joins import sketch_frequent_keys

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of about 0.8%.
HLL_PRECISION = 14

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2000


def distinct_authors(citations: DataFrame) -> DataFrame:
    """Return exact article counts and approximate distinct author counts per heading, per year and overall."""

    def make_group_key(grain: str, label: Column) -> Column:
        return struct(lit(grain).alias("grain"), label.alias("label"))

    year = coalesce(publication_year().cast("string"), lit("unknown"))
    heading_keys = coalesce(
        transform(heading_set(), lambda code: make_group_key("heading", code)), array()
    )
    group_keys = concat(
        array(make_group_key("all", lit("all")), make_group_key("year", year)),
        heading_keys,
    )
    articles = citations.select(group_keys.alias("groups"), author_set().alias("names"))
    authorships = articles.select(
        "groups", posexplode_outer("names").alias("index", "name")
    ).dropna(subset="name")
    group_authors = authorships.select(
        "index", xxhash64("name").alias("author"), inline_outer("groups")
    )
    return group_authors.groupBy("grain", "label").agg(
        count_if(col("index") == 0).alias("articles"),
        hll_sketch_estimate(hll_sketch_agg("author", HLL_PRECISION)).alias("authors"),
    )


def abstract_length_quantiles(citations: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the exact maximum abstract length per publication year."""
    length = F.length("abstract_text")
    yearly_stats = (
        citations.filter(has_abstract())
        .groupBy(publication_year().alias("publication_year"))
        .agg(
            count("*").alias("articles"),
            percentile_approx(length, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max(length).alias("longest"),
        )
    )
    quantiles = (
        col("quantiles")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))
    )
    return yearly_stats.select("publication_year", "articles", *quantiles, "longest")


def most_changed_pmids(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return heavy hitters: every PMID with at least ``min_share`` of events, and none with less than half that.

    The sketch is sized for an error below 0.25 * ``min_share``, and the threshold is 0.75 * ``min_share``.
    """
    sketch = sketch_frequent_keys(
        events,
        "pmid",
        most=math.ceil(2 / min_share),
        counters=math.ceil(32 / min_share),
    )
    estimates = sketch.select(inline("frequent"), "total").toDF(
        "pmid", "estimated_events", "total_events"
    )
    return estimates.filter(
        col("estimated_events") >= 0.75 * min_share * col("total_events")
    )


def rolling_changed_articles(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily, rolling-window and cumulative distinct counts of changed articles for each load date."""
    daily_sketches = (
        filter_valid_events(events)
        .groupBy(utc_date(col("ingestion_ts")).alias("load_date"))
        .agg(
            count("*").alias("event_rows"),
            hll_sketch_agg("pmid", HLL_PRECISION).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here: there is one sketch per day, regardless of log size.
    date_window = Window.orderBy(unix_date("load_date"))

    def estimate_distinct_since(start: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(
                date_window.rangeBetween(start, Window.currentRow)
            )
        )

    return daily_sketches.select(
        "load_date",
        "event_rows",
        hll_sketch_estimate("sketch").alias("day_pmids"),
        estimate_distinct_since(1 - window_days).alias("week_pmids"),
        estimate_distinct_since(Window.unboundedPreceding).alias("total_pmids"),
    )
