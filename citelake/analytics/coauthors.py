"""Co-authorship graph analytics over current articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    explode_outer,
    get,
    lit,
    size,
    try_divide,
)

from citelake.functions.articles import author_set
from citelake.operators.communities import communities
from citelake.operators.graphs import connected_components, hop_distances
from citelake.operators.joins import join_salted
from citelake.operators.pairs import Baskets
from citelake.sources.scratch import materialize


def coauthor_pairs(citations: DataFrame, min_articles: int = 2) -> DataFrame:
    """Return author pairs sharing at least ``min_articles``. A k-author article adds 1 / (k - 1) to ``weight``."""
    articles = citations.select(
        "source_id",
        author_set().alias("members"),
        col("publication_date").alias("last_date"),
    )
    weighted = articles.withColumn("weight", try_divide(lit(1.0), size("members") - 1))
    pairs = Baskets(weighted, {"weight": F.sum, "last_date": F.max}).pairs(min_articles)
    return pairs.withColumnsRenamed({"a": "key_a", "b": "key_b", "shared": "articles"})


def coauthor_components(citations: DataFrame) -> DataFrame:
    """Return each author's connected component, labeled by its minimum name key, and the component size."""
    article_authors = citations.select(author_set().alias("names")).withColumn(
        "a", get("names", 0)
    )
    # Linking each author to the first gives the same components as generating all pairs.
    edges = article_authors.select("a", explode_outer("names").alias("b")).filter(
        col("b").isNotNull()
    )
    return _add_group_name_and_size(connected_components(edges), "component")


def coauthor_communities(citations: DataFrame) -> DataFrame:
    """Return each author's community of frequent co-authors, labeled by its minimum name key, and its size."""
    return _add_group_name_and_size(communities(_authorships(citations)), "community")


def collaboration_distance(citations: DataFrame) -> DataFrame:
    """Return each author's hop distance from the most published author, or null if unreachable."""
    authorships = materialize(_authorships(citations))
    article_counts = authorships.groupBy("member").count()
    top_author = article_counts.orderBy(desc("count"), "member").limit(1)
    distances = article_counts.join(
        hop_distances(authorships, top_author), "member", "left"
    )
    return distances.select(col("member").alias("name_key"), "distance")


def _authorships(citations: DataFrame) -> DataFrame:
    return citations.select(
        col("source_id").alias("group"), explode(author_set()).alias("member")
    )


def _add_group_name_and_size(assignments: DataFrame, group_col: str) -> DataFrame:
    """Convert (author, label) rows to ``name_key``, the group's minimum name key and the group size."""
    members = assignments.toDF("name_key", "label")
    groups = members.groupBy("label").agg(
        F.min("name_key").alias(group_col), count("*").alias(f"{group_col}_size")
    )
    return join_salted(members, groups, "label").drop("label")
