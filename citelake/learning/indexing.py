"""Suggest subject headings for articles based on word-heading co-occurrence in indexed articles.

The model is a matrix of hashed words by headings, whose size does not depend on the number of articles. It is
partitioned into bands of headings, and each task multiplies one band by one block of articles. Words are never used
as a join key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log2,
    pmod,
    sequence,
    transform,
)

from citelake.functions.articles import article_words, heading_set
from citelake.functions.text import list_length
from citelake.learning.features import hash_feature, holdout_condition
from citelake.operators.joins import Lookup
from citelake.operators.ranking import top_per_group
from citelake.sources.scratch import Snapshot, self_cleaning

# Number of hashed word features. One extra bias feature, shared by all articles, represents the heading's prior.
DIMENSIONS = 1 << 16

HEADINGS_PER_BAND = 128
ARTICLES_PER_BLOCK = 50_000

# Additive smoothing: assume this many extra occurrences of a word without the heading, to down-weight rare words.
SMOOTHING_PSEUDOCOUNT = 2


@self_cleaning
def suggest_headings(
    citations: DataFrame, held_out: Column | None = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` most likely headings for each article that has no headings or matches ``held_out``.

    A word's evidence is how much it raises a heading's probability above the prior. A heading's score sums the
    IDF-weighted squared evidence of the article's words, so one highly predictive word outweighs many weak ones.
    """
    features = array_distinct(
        transform(article_words(), lambda word: hash_feature(word, DIMENSIONS))
    )
    is_training = ~holdout_condition(held_out) & (list_length(heading_set()) > 0)
    columns = (
        features.alias("features"),
        heading_set().alias("headings"),
        is_training.alias("training"),
    )
    articles = Snapshot(
        citations.select("source_id", *columns), training=count_if("training")
    )
    train_df = articles.rows.filter("training")
    train_count = articles.metrics["training"] or 0
    by_heading = train_df.select(explode("headings").alias("descriptor_ui")).groupBy(
        "descriptor_ui"
    )
    priors = Lookup(
        by_heading.agg((count("*") / max(train_count, 1)).alias("prior")),
        "descriptor_ui",
    )

    bucket_counts = {
        "band": priors.count // HEADINGS_PER_BAND + 1,
        "block": (articles.count - train_count) // ARTICLES_PER_BLOCK + 1,
    }

    def bucket_and_replicate(
        df: DataFrame, key: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        df = df.withColumn(
            bucket_col, pmod(F.hash(key), lit(bucket_counts[bucket_col]))
        )
        return df.withColumn(
            replica_col, explode(sequence(lit(0), lit(bucket_counts[replica_col] - 1)))
        )

    unindexed = articles.rows.filter("NOT training").select("source_id", "features")
    blocks = bucket_and_replicate(unindexed, "source_id", "block", "band").groupBy(
        *bucket_counts
    )
    bands = bucket_and_replicate(
        _fit_weights(train_df, train_count, priors), "descriptor_ui", "band", "block"
    ).groupBy(*bucket_counts)
    schema = "source_id string, descriptor_ui string, score double"
    scores = blocks.cogroup(bands).applyInArrow(
        lambda block, band: _top_k_headings_in_band(block, band, k), schema
    )
    top_k = top_per_group(
        scores, ["source_id"], [desc("score"), "descriptor_ui"], k, "suggestion_rank"
    )
    return top_k.select("source_id", "suggestion_rank", "descriptor_ui", "score")


def _fit_weights(train_df: DataFrame, train_count: int, priors: Lookup) -> DataFrame:
    """Return the model's non-zero weights as (feature, descriptor_ui, weight)."""
    occurrences = train_df.select("headings", explode("features").alias("feature"))
    cooccurrences = (
        occurrences.withColumn("descriptor_ui", explode("headings"))
        .groupBy("feature", "descriptor_ui")
        .count()
    )
    # Safe to broadcast: there is at most one row per feature.
    frequencies = broadcast(
        occurrences.groupBy("feature").agg(count("*").alias("seen"))
    )
    evidence = (col("count") - col("seen") * col("prior")) / (
        col("seen") + SMOOTHING_PSEUDOCOUNT
    )
    idf = log2(1 + train_count / col("seen"))
    positive_pairs = priors.join(cooccurrences.join(frequencies, "feature")).filter(
        evidence > 0
    )
    word_weights = positive_pairs.select(
        "feature", "descriptor_ui", (idf * evidence**2).alias("weight")
    )
    return word_weights.union(
        priors.rows.select(lit(DIMENSIONS), "descriptor_ui", col("prior") ** 2)
    )


def _top_k_headings_in_band(block: pa.Table, band: pa.Table, k: int) -> pa.Table:
    headings = band["descriptor_ui"].unique().sort()
    matrix = np.zeros((DIMENSIONS + 1, len(headings)), np.float32)
    matrix[
        band["feature"].to_numpy(),
        pc.index_in(band["descriptor_ui"], headings).to_numpy(),
    ] = band["weight"]
    scores = np.tile(matrix[DIMENSIONS].astype(float), (len(block), 1))
    for row, features in zip(scores, block["features"].to_pylist()):
        row += matrix[features or []].sum(axis=0, dtype=float)
    top_indices = np.argsort(-scores, kind="stable")[:, :k]
    return pa.table(
        {
            "source_id": block["source_id"].take(
                np.arange(len(block)).repeat(top_indices.shape[1])
            ),
            "descriptor_ui": headings.take(top_indices.ravel()),
            "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
        }
    )
