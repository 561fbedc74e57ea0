"""Reports on citations, retractions, errata and updates between articles. Each takes a change log as input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    size,
    sqrt,
    struct,
    when,
)

from citelake.functions import citation
from citelake.functions.articles import author_set
from citelake.functions.identifiers import uuid5
from citelake.operators.changes import is_delete
from citelake.operators.current import current_fields, latest_fields, staged_date
from citelake.operators.graphs import connected_components, pagerank
from citelake.operators.joins import join_lookup, join_salted
from citelake.operators.pairs import Baskets
from citelake.sources.scratch import materialize

# Types of links between articles.
CITES = "Cites"
RETRACTS = "RetractionOf"
CORRECTION_LINK_TYPES = ("ErratumFor", RETRACTS, "UpdateOf")


def citing_retracted_work(changes: DataFrame) -> DataFrame:
    """Return citations from current articles to articles that were retracted or deleted by the feed."""
    latest = materialize(
        latest_fields(
            changes,
            _extract_linked_pmids(CITES).alias("cites"),
            _extract_linked_pmids(RETRACTS).alias("retracts"),
        )
    )
    retracted = latest.select(
        explode("retracts").alias("cited_id"), col("source_id").alias("notice_id")
    )
    deleted = latest.filter(is_delete()).select(col("source_id").alias("cited_id"))
    withdrawn = (
        retracted.unionByName(deleted, allowMissingColumns=True)
        .groupBy("cited_id")
        .agg(
            F.min("notice_id").alias("notice_id"),
            bool_or(col("notice_id").isNull()).alias("deleted"),
        )
    )
    edges = latest.select("source_id", explode("cites").alias("cited_id"))
    return join_salted(edges, withdrawn, "cited_id").select(
        "source_id", "cited_id", "notice_id", "deleted"
    )


def cocited_articles(changes: DataFrame, min_citers: int = 2) -> DataFrame:
    """Return co-cited pairs of current articles, with the cosine similarity of their sets of citing articles."""
    edges = _build_citation_edges(_articles_with_references(changes))
    baskets = Baskets(
        edges.groupBy("source_id").agg(collect_list("cited_id").alias("members"))
    )
    return baskets.with_member_counts(baskets.pairs(min_citers)).select(
        col("a").alias("id_a"),
        col("b").alias("id_b"),
        col("shared").alias("citers"),
        (col("shared") / sqrt(col("lists_a").cast("double") * col("lists_b"))).alias(
            "strength"
        ),
    )


def citation_pagerank(changes: DataFrame) -> DataFrame:
    """Compute each current article's citation count and PageRank in the citation graph."""
    articles = _articles_with_references(changes)
    edges = materialize(
        _build_citation_edges(articles).withColumnsRenamed(
            {"source_id": "source", "cited_id": "target"}
        )
    )
    scores = pagerank(articles.select(col("source_id").alias("node")), edges)
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("citers")
    )
    node_metrics = scores.join(in_degrees, "node", "left").fillna({"citers": 0})
    return node_metrics.select(col("node").alias("source_id"), "citers", "score")


def author_h_index(changes: DataFrame) -> DataFrame:
    """Compute each author's h-index and their article, citation and self-citation counts."""
    articles = _articles_with_references(
        changes, author_set(citation.author_names(col("document"))).alias("names")
    )
    citation_counts = (
        articles.select(explode("cites").alias("source_id"))
        .groupBy("source_id")
        .agg(count("*").alias("citers"))
    )
    articles_with_counts = articles.join(citation_counts, "source_id", "left").fillna(
        {"citers": 0}
    )

    # Window partitions stay small: one row per distinct citation count, and n rows need about n * n / 2 citations.
    histogram = (
        articles_with_counts.withColumn("name", explode("names"))
        .groupBy("name", "citers")
        .count()
    )
    cumulative_articles = F.sum("count").over(
        Window.partitionBy("name").orderBy(desc("citers"))
    )
    author_stats = (
        histogram.withColumn("at_least", cumulative_articles)
        .groupBy("name")
        .agg(
            F.sum("count").alias("articles"),
            F.sum(col("count") * col("citers")).alias("citations"),
            F.max(least("citers", "at_least")).cast("int").alias("h_index"),
        )
    )
    return author_stats.join(_count_self_citations(articles), "name", "left").select(
        uuid5(col("name")).alias("author_id"),
        "articles",
        "citations",
        coalesce("count", lit(0)).alias("self_citations"),
        "h_index",
    )


def _count_self_citations(articles: DataFrame) -> DataFrame:
    """Return (name, count) for citations where the author is on both the citing and the cited article.

    Each citation's shorter author list is looked up in the longer one, limiting fan-out from consortium articles.
    """
    with_sizes = articles.withColumn("size", size("names"))
    edges = with_sizes.select("source_id", "size", explode("cites").alias("cited_id"))
    edges = join_salted(
        edges,
        with_sizes.select("source_id", "size").toDF("cited_id", "cited_size"),
        "cited_id",
    )
    citing_is_shorter = col("size") <= col("cited_size")
    oriented_edges = edges.select(
        when(citing_is_shorter, col("source_id"))
        .otherwise(col("cited_id"))
        .alias("shorter"),
        when(citing_is_shorter, col("cited_id"))
        .otherwise(col("source_id"))
        .alias("longer"),
    )
    authorships = articles.select("source_id", explode("names"))
    candidates = join_salted(
        materialize(oriented_edges), authorships.toDF("shorter", "name"), "shorter"
    )
    candidate_counts = candidates.groupBy("longer", "name").count()
    self_citations = candidate_counts.join(
        authorships.toDF("longer", "name"), ["longer", "name"], "left_semi"
    )
    return self_citations.groupBy("name").agg(F.sum("count").alias("count"))


def correction_families(changes: DataFrame) -> DataFrame:
    """Group articles connected by updates, errata or retractions, and identify the newest article in each family."""
    fields = (
        staged_date(),
        _extract_linked_pmids(*CORRECTION_LINK_TYPES).alias("corrects"),
        _extract_linked_pmids(RETRACTS).alias("retracts"),
    )
    articles = materialize(current_fields(changes, *fields))
    edges = _build_citation_edges(articles, "corrects").withColumnsRenamed(
        {"source_id": "a", "cited_id": "b"}
    )
    notices = _build_citation_edges(articles, "retracts").select("source_id").distinct()
    members = (
        connected_components(edges)
        .withColumnRenamed("node", "source_id")
        .join(articles.select("source_id", "publication_date"), "source_id")
        .join(notices.withColumn("is_notice", lit(True)), "source_id", "left")
    )
    families = members.groupBy("component").agg(
        F.min("source_id").alias("family_id"),
        count("*").alias("family_size"),
        max_by("source_id", struct("publication_date", "source_id")).alias("newest_id"),
        (count("is_notice") > 0).alias("has_retraction"),
    )
    return join_lookup(
        members.select("source_id", "component"), families, "component"
    ).drop("component")


def _extract_linked_pmids(*link_types: str) -> Column:
    return citation.linked_pmids(col("document"), *link_types)


def _articles_with_references(changes: DataFrame, *columns: Column) -> DataFrame:
    """Return current articles with their cited PMIDs in ``cites``, materialized to avoid reparsing."""
    return materialize(
        current_fields(changes, _extract_linked_pmids(CITES).alias("cites"), *columns)
    )


def _build_citation_edges(articles: DataFrame, pmids_col: str = "cites") -> DataFrame:
    """Explode ``pmids_col`` into (source_id, cited_id) edges, keeping only those that point to current articles."""
    edges = articles.select("source_id", explode(pmids_col).alias("cited_id"))
    return join_salted(
        edges,
        articles.select(col("source_id").alias("cited_id")),
        "cited_id",
        how="left_semi",
    )
