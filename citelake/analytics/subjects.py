"""Subject heading statistics over a table of current articles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    size,
)

from citelake.functions.articles import heading_set, major_heading_set, publication_year
from citelake.operators.graphs import ancestors
from citelake.operators.joins import join_lookup
from citelake.operators.pairs import Baskets
from citelake.operators.ranking import top_per_group
from citelake.operators.similar_sets import similar_sets

Period = tuple[int, int]


def top_headings_by_year(citations: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent headings per publication year, with their share of its indexed articles."""
    articles = citations.select(
        publication_year().alias("publication_year"),
        heading_set().alias("headings"),
        major_heading_set().alias("major"),
    ).dropna(subset="publication_year")
    counts = (
        articles.withColumn("descriptor_ui", explode("headings"))
        .groupBy("publication_year", "descriptor_ui")
        .agg(
            count("*").alias("articles"),
            count_if(array_contains("major", col("descriptor_ui"))).alias(
                "major_articles"
            ),
        )
    )
    top_headings = top_per_group(
        counts,
        ["publication_year"],
        [desc("articles"), "descriptor_ui"],
        k,
        "heading_rank",
    )
    totals = articles.groupBy("publication_year").agg(
        count_if(size("headings") > 0).alias("indexed")
    )
    return top_headings.join(totals, "publication_year").select(
        "publication_year",
        "heading_rank",
        "descriptor_ui",
        "articles",
        "major_articles",
        (col("articles") / col("indexed")).alias("share"),
    )


def emerging_headings(
    citations: DataFrame,
    earlier: Period = (2015, 2019),
    recent: Period = (2020, 2024),
    min_recent: int = 3,
    min_growth: int = 2,
) -> DataFrame:
    """Find headings whose share of indexed articles grew at least ``min_growth``-fold between the two periods.

    Add-one smoothing keeps the growth ratio finite for new headings.
    """
    year = col("year")
    count_exprs = count_if(year.between(*earlier)).alias("earlier"), count_if(
        year.between(*recent)
    ).alias("recent")
    indexed = citations.select(
        publication_year().alias("year"), heading_set().alias("headings")
    ).filter((year.between(*earlier) | year.between(*recent)) & (size("headings") > 0))
    totals = indexed.agg(*count_exprs).first()
    counts = (
        indexed.withColumn("descriptor_ui", explode("headings"))
        .groupBy("descriptor_ui")
        .agg(*count_exprs)
    )
    # Decimals keep the products exact where 64-bit integers would overflow.
    numerator = (col("recent") + 1).cast("decimal(16)") * (totals["earlier"] + 1)
    denominator = (col("earlier") + 1).cast("decimal(16)") * (totals["recent"] + 1)
    emerging = counts.filter(
        (col("recent") >= min_recent) & (numerator >= denominator * min_growth)
    )
    return emerging.withColumn(
        "growth", numerator.cast("double") / denominator.cast("double")
    )


def heading_trends(
    citations: DataFrame, period: Period = (2005, 2024), min_articles: int = 5
) -> DataFrame:
    """Fit a least-squares trend to each heading's yearly article count over ``period`` and forecast the next year.

    Years without articles count as zero. They do not affect the sums, so no rows are generated for them.
    """
    start_year, end_year = period
    num_years = end_year - start_year + 1
    mean_year = (start_year + end_year) / 2
    squared_deviations = num_years * (num_years**2 - 1) / 12
    articles = citations.withColumn("year", publication_year()).filter(
        col("year").between(start_year, end_year)
    )
    sums = (
        articles.withColumn("descriptor_ui", explode(heading_set()))
        .groupBy("descriptor_ui")
        .agg(
            count("*").alias("articles"),
            F.sum(col("year") - mean_year).alias("deviations"),
        )
    )
    slope = col("deviations") / squared_deviations
    forecast = greatest(
        col("articles") / num_years + slope * (end_year + 1 - mean_year), lit(0.0)
    )
    return sums.filter(col("articles") >= min_articles).select(
        "descriptor_ui",
        "articles",
        F.round(slope, 6).alias("slope"),
        F.round(forecast, 6).alias("forecast"),
    )


def heading_cooccurrence(citations: DataFrame, min_articles: int = 3) -> DataFrame:
    """Return co-occurring heading pairs with their lift and Jaccard similarity."""
    baskets = Baskets(citations.select("source_id", heading_set().alias("members")))
    pair_count = col("shared")
    count_a = col("lists_a")
    count_b = col("lists_b")
    return baskets.with_member_counts(baskets.pairs(min_articles)).select(
        col("a").alias("ui_a"),
        col("b").alias("ui_b"),
        pair_count.alias("articles"),
        (
            pair_count * float(baskets.non_empty) / (count_a.cast("double") * count_b)
        ).alias("lift"),
        (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
    )


def subject_rollup(citations: DataFrame, tree: DataFrame) -> DataFrame:
    """Count the descendants, directly indexed articles and total subtree articles of each descriptor in ``tree``."""
    closure = ancestors(
        tree.select(
            col("descriptor_ui").alias("node"), col("parent_ui").alias("parent")
        )
    )
    descendant_counts = closure.groupBy(col("ancestor").alias("descriptor_ui")).agg(
        (count("*") - 1).alias("narrower"),
        bool_or(col("node") == col("ancestor")).alias("listed"),
    )
    ancestor_lists = closure.groupBy("node").agg(
        collect_list("ancestor").alias("lineage")
    )
    headings = join_lookup(
        citations.select("source_id", explode(heading_set()).alias("node")),
        ancestor_lists,
        "node",
    )
    rolled_up = (
        headings.withColumn("descriptor_ui", explode("lineage"))
        .groupBy("source_id", "descriptor_ui")
        .agg(bool_or(col("node") == col("descriptor_ui")).alias("direct"))
    )
    article_counts = rolled_up.groupBy("descriptor_ui").agg(
        count_if("direct").alias("direct_articles"), count("*").alias("total_articles")
    )
    return (
        descendant_counts.filter("listed")
        .drop("listed")
        .join(article_counts, "descriptor_ui", "left")
        .fillna(0)
    )


def withdrawn_headings(citations: DataFrame, tree: DataFrame) -> DataFrame:
    """Find descriptors that are missing from ``tree`` but still referenced by articles or child descriptors."""
    headings = citations.select(
        publication_year().alias("year"), explode(heading_set()).alias("descriptor_ui")
    )
    usage = headings.groupBy("descriptor_ui").agg(
        count("*").alias("articles"), F.max("year").alias("last_year")
    )
    by_parent = tree.dropna(subset="parent_ui").groupBy(
        col("parent_ui").alias("descriptor_ui")
    )
    child_counts = by_parent.agg(count_distinct(tree["descriptor_ui"]).alias("orphans"))
    referenced = usage.join(child_counts, "descriptor_ui", "full")
    withdrawn = referenced.join(tree, "descriptor_ui", "left_anti").fillna(
        {"articles": 0, "orphans": 0}
    )
    return withdrawn.select("descriptor_ui", "articles", "last_year", "orphans")


def related_articles(
    citations: DataFrame,
    min_similarity: Fraction = Fraction(3, 5),
    min_headings: int = 3,
) -> DataFrame:
    """Find all article pairs with similar heading sets, measured by Jaccard similarity."""
    heading_sets = citations.select(
        col("source_id").alias("id"), heading_set().alias("items")
    )
    return similar_sets(heading_sets, min_similarity, min_headings).withColumnRenamed(
        "shared", "shared_headings"
    )
