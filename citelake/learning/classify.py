"""Naive Bayes text classification for abstract section roles and clinical trial screening."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    lit,
    log1p,
    size,
    when,
)

from citelake.analytics.details import abstract_sections
from citelake.functions import citation
from citelake.functions.articles import article_words
from citelake.functions.numbers import FIXED_POINT_SCALE, to_fixed_point
from citelake.functions.text import words
from citelake.learning.features import feature_set, holdout_condition
from citelake.operators.current import current_fields
from citelake.sources.scratch import Snapshot

# Roles that indexers assign to the sections of a structured abstract.
SECTION_ROLES = ("BACKGROUND", "OBJECTIVE", "METHODS", "RESULTS", "CONCLUSIONS")

CLINICAL_TRIAL = "Clinical Trial"

# Additive smoothing: each feature gets this pseudocount, split across classes in proportion to their feature totals.
# Rare words therefore carry little weight until there is enough evidence linking them to a class.
SMOOTHING_PSEUDOCOUNT = 20


def label_sections(changes: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Predict the role of each unlabelled or held-out abstract section using only its text."""
    label = when(col("category").isin(*SECTION_ROLES), col("category"))
    sections = abstract_sections(changes).dropna(subset="text")
    features = feature_set(words("text"))
    samples = sections.select(
        "source_id", "section_rank", label.alias("label"), features.alias("features")
    )
    argmax = array_position("scores", array_max("scores")).cast("int")
    return naive_bayes(samples, SECTION_ROLES, held_out).select(
        "source_id",
        "section_rank",
        col("label").alias("known_category"),
        element_at(lit(list(SECTION_ROLES)), argmax).alias("predicted_category"),
    )


def screen_trials(changes: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Predict the clinical trial probability for each article that has no publication type or is held out."""
    articles = current_fields(
        changes,
        "title",
        "abstract_text",
        citation.publication_types(col("document")).alias("types"),
    )
    is_trial = when(size("types") > 0, array_contains("types", CLINICAL_TRIAL))
    samples = articles.select(
        "source_id",
        is_trial.alias("label"),
        feature_set(article_words()).alias("features"),
    )
    log_odds = col("scores")[1] - col("scores")[0]
    return naive_bayes(samples, (False, True), held_out).select(
        "source_id",
        col("label").alias("is_trial"),
        (1 / (1 + exp(-log_odds))).alias("trial_score"),
    )


def naive_bayes(
    samples: DataFrame, classes: Sequence[object], held_out: Column | None = None
) -> DataFrame:
    """Train on the labelled ``samples`` whose ``source_id`` does not match ``held_out``, and score the rest.

    ``samples`` must have ``features``, a nullable ``label``, and row key columns that include ``source_id``.
    The result replaces ``features`` with ``scores``, an array of one log-likelihood per class.
    """
    in_training = col("label").isNotNull() & ~holdout_condition(held_out)
    in_class = {f"class_{i}": col("label") == label for i, label in enumerate(classes)}
    dataset = Snapshot(
        samples,
        **{
            name: count_if(in_training & condition)
            for name, condition in in_class.items()
        },
    )

    occurrences = dataset.rows.filter(in_training).select(
        "label", explode("features").alias("feature")
    )
    feature_counts = Snapshot(
        occurrences.groupBy("feature").agg(
            *(count_if(condition).alias(name) for name, condition in in_class.items())
        ),
        **{name: F.sum(name) for name in in_class},
    )
    totals = {name: (total or 0) + 1 for name, total in feature_counts.metrics.items()}
    pseudocounts = {
        name: SMOOTHING_PSEUDOCOUNT * total / sum(totals.values())
        for name, total in totals.items()
    }
    weights = feature_counts.rows.select(
        "feature",
        *(
            to_fixed_point(log1p(col(name) / pseudocounts[name])).alias(name)
            for name in in_class
        ),
    )

    unscored = dataset.rows.filter(~in_training).withColumn(
        "feature", explode_outer("features")
    )
    scores = (
        coalesce(F.sum(name), lit(0)) / FIXED_POINT_SCALE
        + math.log(dataset.metrics[name] + 1)
        for name in in_class
    )
    # Safe to broadcast: the weights table has at most one row per feature.
    weighted = unscored.join(broadcast(weights), "feature", "left")
    return weighted.groupBy(*samples.drop("features").columns).agg(
        array(*scores).alias("scores")
    )
