"""Analytical queries on the mirror's articles, subjects, authors and citations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from citelake.analytics import (
    authors,
    citations,
    coauthors,
    details,
    estimates,
    subjects,
)
from citelake.analytics.search import search_abstracts
from citelake.queries.inputs import staged_changes
from citelake.sources.dataset import Dataset

DEFAULT_SEARCH_TERMS = ("chronic", "receptor", "resistance")


def abstract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per abstract section, with its label and role."""
    return details.abstract_sections(staged_changes(spark, data_dir))


def mesh_qualifier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per article, descriptor and qualifier."""
    return details.heading_qualifiers(staged_changes(spark, data_dir))


def journal_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise publications by journal and year."""
    return details.journal_years(staged_changes(spark, data_dir))


def funder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise funded research by agency."""
    return details.funders(staged_changes(spark, data_dir))


def substance_heading_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject headings that co-occur with each chemical substance."""
    return details.substance_subjects(staged_changes(spark, data_dir))


def institution_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-authored articles for each pair of institutions."""
    return details.institution_pairs(staged_changes(spark, data_dir))


def abstract_search(
    spark: SparkSession, data_dir: str, query: Sequence[str] = DEFAULT_SEARCH_TERMS
) -> DataFrame:
    """Return the top 100 English abstracts by relevance to the terms in ``query``."""
    return search_abstracts(Dataset(spark, data_dir).citation_texts(), query)


def approx_abstract_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of abstract length per publication year."""
    return estimates.abstract_length_quantiles(Dataset(spark, data_dir).citations())


def top_headings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent subject headings per publication year."""
    return subjects.top_headings_by_year(Dataset(spark, data_dir).citations())


def emerging_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects whose share of articles at least doubled from 2015-2019 to 2020-2024."""
    return subjects.emerging_headings(Dataset(spark, data_dir).citations())


def heading_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's trend from 2005 to 2024 and its forecast for 2025."""
    return subjects.heading_trends(Dataset(spark, data_dir).citations())


def heading_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-occurrence graph of subject headings."""
    return subjects.heading_cooccurrence(Dataset(spark, data_dir).citations())


def subject_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up article counts for each subject, including all its descendants."""
    data = Dataset(spark, data_dir)
    return subjects.subject_rollup(data.citations(), data.subject_tree())


def withdrawn_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptors that were removed from the vocabulary but are still in use and need re-indexing."""
    data = Dataset(spark, data_dir)
    return subjects.withdrawn_headings(data.citations(), data.subject_tree())


def approx_related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs with near-identical subject headings, with no false negatives."""
    return subjects.related_articles(Dataset(spark, data_dir).citations())


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per author name: article count, byline positions, active years and latest affiliation."""
    return authors.author_profiles(Dataset(spark, data_dir).citations())


def author_affiliation_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-to-year changes in author affiliation."""
    return authors.affiliation_moves(Dataset(spark, data_dir).citations())


def heading_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five authors by article count for each major heading."""
    return authors.heading_experts(Dataset(spark, data_dir).citations())


def author_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find author IDs that map to more than one person."""
    return authors.name_collisions(Dataset(spark, data_dir).citations())


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author counts per subject, per year and overall."""
    return estimates.distinct_authors(Dataset(spark, data_dir).citations())


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted graph of repeat co-authors."""
    return coauthors.coauthor_pairs(Dataset(spark, data_dir).citations())


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-author graph."""
    return coauthors.coauthor_components(Dataset(spark, data_dir).citations())


def coauthor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify research groups by community detection on the co-author graph."""
    return coauthors.coauthor_communities(Dataset(spark, data_dir).citations())


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's shortest-path distance, in hops, from the most published author."""
    return coauthors.collaboration_distance(Dataset(spark, data_dir).citations())


def citing_retracted_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find citations from current articles to retracted or deleted articles."""
    return citations.citing_retracted_work(staged_changes(spark, data_dir))


def cocited_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs co-cited by at least two other articles."""
    return citations.cocited_articles(staged_changes(spark, data_dir))


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current article's PageRank in the citation graph."""
    return citations.citation_pagerank(staged_changes(spark, data_dir))


def author_h_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's citation counts and h-index."""
    return citations.author_h_index(staged_changes(spark, data_dir))


def correction_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles with their updates, errata and retraction notices."""
    return citations.correction_families(staged_changes(spark, data_dir))
