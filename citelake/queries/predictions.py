"""Queries that train a model on the mirror and return its predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from citelake.learning import classify, indexing, neighbours, people, topics
from citelake.queries.inputs import staged_changes
from citelake.sources.dataset import Dataset


def is_holdout() -> Column:
    """Return a predicate for holdout articles, whose labels are withheld from training for evaluation."""
    return col("source_id").endswith("0") | col("source_id").endswith("1")


def suggest_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five subject headings for each unlabelled or holdout article."""
    return indexing.suggest_headings(
        Dataset(spark, data_dir).citation_texts(), is_holdout()
    )


def label_abstract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the role of each unlabelled or holdout abstract section."""
    return classify.label_sections(staged_changes(spark, data_dir), is_holdout())


def screen_clinical_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the clinical trial probability for holdout articles and those without a publication type."""
    return classify.screen_trials(staged_changes(spark, data_dir), is_holdout())


def abstract_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each abstract to one of twenty topics learned from the text without supervision."""
    return topics.abstract_topics(Dataset(spark, data_dir).citation_texts())


def approx_similar_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five similar articles for each article that has an abstract."""
    return neighbours.similar_abstracts(Dataset(spark, data_dir).citation_texts())


def disambiguate_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each named author entry to a predicted person identity."""
    return people.disambiguate_authors(
        Dataset(spark, data_dir).citations(), is_holdout()
    )
