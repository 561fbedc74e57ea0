"""Cluster abstracts into topics using spherical k-means on their TF-IDF vectors.

Seeds are chosen by a hash of the text and sums use integer arithmetic, so unlike Spark's built-in k-means,
the result does not depend on how the table is partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    pmod,
    transform,
    xxhash64,
)

from citelake.functions.articles import article_words, has_abstract
from citelake.functions.numbers import FIXED_POINT_SCALE
from citelake.learning.features import hash_feature, flatten_with_row_indices
from citelake.sources.scratch import Snapshot, self_cleaning

# Words are hashed to this many dimensions, which bounds the size of the centroids.
DIMENSIONS = 1 << 15


@dataclass(frozen=True)
class _TopicModel:
    """The IDF weight of each dimension and one unit-length centroid per topic."""

    idf: np.ndarray
    centres: np.ndarray

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each article to its nearest centroid, yielding batches of (source_id, topic)."""
        for batch in batches:
            topics = self._nearest(len(batch), *self._vectors(batch))
            yield pa.record_batch(
                {"source_id": batch["source_id"], "topic": topics.astype(np.int32)}
            )

    def sum_by_topic(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum a partition's vectors by topic, as (cell, total) where ``cell`` indexes the flattened centroid matrix.

        Uses the input's ``topic`` column if present, and the nearest centroid otherwise.
        """
        sums = np.zeros(self.centres.size, np.int64)
        for batch in batches:
            rows, dimensions, weights = vectors = self._vectors(batch)
            has_topic = "topic" in batch.schema.names
            topics = (
                batch["topic"].to_numpy()
                if has_topic
                else self._nearest(len(batch), *vectors)
            )
            np.add.at(
                sums,
                topics[rows] * DIMENSIONS + dimensions,
                np.rint(weights * FIXED_POINT_SCALE).astype(np.int64),
            )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "total": sums[cells]})

    def _vectors(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the batch's L2-normalized TF-IDF vectors in sparse COO format, as (rows, dimensions, weights)."""
        features, row_indices = flatten_with_row_indices(batch["features"])
        cells, counts = np.unique(
            row_indices * DIMENSIONS + features, return_counts=True
        )
        rows, dimensions = np.divmod(cells, DIMENSIONS)
        weights = counts * self.idf[dimensions]
        norms = np.sqrt(np.bincount(rows, weights**2, len(batch)))
        return rows, dimensions, weights / np.where(norms > 0, norms, 1)[rows]

    def _nearest(
        self,
        num_rows: int,
        rows: np.ndarray,
        dimensions: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        return np.argmax(
            [
                np.bincount(rows, weights * centroid[dimensions], num_rows)
                for centroid in self.centres
            ],
            axis=0,
        )


@self_cleaning
def abstract_topics(citations: DataFrame, topics: int = 20) -> DataFrame:
    """Return the zero-based ``topic`` and its ``topic_size`` for each article with an abstract.

    Iterates until the topic assignments converge.
    """
    features = transform(article_words(), lambda word: hash_feature(word, DIMENSIONS))
    articles = Snapshot(
        citations.filter(has_abstract()).select("source_id", features.alias("features"))
    )

    model = _TopicModel(
        _compute_idf(articles), np.zeros((topics, DIMENSIONS), np.float32)
    )
    model = _update_centroids(model, _sample_seed_articles(articles.rows, topics))
    # The sums are exact, so converged assignments reproduce identical centroids.
    seen_digests = set()
    while (digest := hashlib.sha256(model.centres).digest()) not in seen_digests:
        seen_digests.add(digest)
        model = _update_centroids(model, articles.rows.select("features"))

    sizes = array(*(count_if(col("topic") == topic) for topic in range(topics)))
    assigned = Snapshot(
        articles.rows.mapInArrow(model.assign, "source_id string, topic int"),
        sizes=sizes,
    )
    return assigned.rows.withColumn(
        "topic_size", lit(assigned.metrics["sizes"])[col("topic")].cast("bigint")
    )


def _compute_idf(articles: Snapshot) -> np.ndarray:
    """Compute each dimension's IDF. Dimensions found in only one article get 0, since they link it to no other."""
    occurrences = articles.rows.select(
        explode(array_distinct("features")).alias("dimension")
    )
    doc_freqs = occurrences.groupBy("dimension").count().filter("count > 1").toArrow()
    idf = np.zeros(DIMENSIONS)
    idf[doc_freqs["dimension"].to_numpy()] = np.log(
        articles.count / doc_freqs["count"].to_numpy()
    )
    return idf


def _sample_seed_articles(articles: DataFrame, topics: int) -> DataFrame:
    """Pick one pseudo-random seed article per topic. Duplicate texts share a hash, so they seed at most one topic."""
    content_hash = xxhash64("features")
    min_hashes = articles.groupBy(pmod(content_hash, lit(topics)).alias("topic")).agg(
        F.min(content_hash).alias("lot")
    )
    seeds = articles.withColumn("lot", content_hash).join(broadcast(min_hashes), "lot")
    return seeds.select("topic", "features").distinct()


def _update_centroids(model: _TopicModel, articles: DataFrame) -> _TopicModel:
    """Return a copy of the model with each centroid set to the normalized mean of its articles' vectors."""
    partial_sums = articles.mapInArrow(model.sum_by_topic, "cell bigint, total bigint")
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(model.centres.shape)
    sums.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return replace(
        model, centres=(sums / np.where(norms > 0, norms, 1)).astype(np.float32)
    )
