"""Nearest-neighbour search over abstracts, using the cosine similarity of their TF-IDF vectors.

An all-pairs comparison would be quadratic. Instead, articles are sorted several times by a weighted MinHash of
their words, which places similar articles close together, and each is compared only with nearby articles.
Sorting produces equal-sized blocks, so common words and duplicate texts do not cause skew.

With a fixed number of orderings, recall drops as the corpus grows. Exact neighbours are therefore computed for a
sample of articles, and orderings are added until the approximate results are close enough to that ground truth.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from citelake.functions.articles import article_words, has_abstract
from citelake.learning.features import flatten_with_row_indices
from citelake.operators.joins import join_lookup
from citelake.operators.ranking import with_lag_lead_cumsum, top_per_group
from citelake.sources.scratch import Snapshot, materialize

# MinHash samples per sort key. Ties on the first sampled term are broken by the second and third.
_DRAWS_PER_ORDERING = 3

# A block's similarities are summed over this many terms at a time, which bounds a task's memory.
_TERMS_PER_STEP = 8192

# Approximate size of the sample whose exact neighbours are used to evaluate search quality.
_SAMPLE_ROWS = 500

# Approximate number of articles from each side in one tile of the exact search.
_TILE_ROWS = 640

_PAIRS_SCHEMA = "source_id string, neighbour_id string, similarity double"


def similar_abstracts(
    citations: DataFrame,
    k: int = 5,
    orderings: int = 8,
    block: int = 256,
    floor: float = 0.8,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per article with an abstract, with exact cosine similarities.

    The search starts with ``orderings`` orderings, each split into blocks of ``block`` articles compared pairwise.
    The number of orderings doubles until a sample's total similarity reaches the fraction ``floor`` of the exact
    result. Falls back to exact search once doubling would need as many comparisons as there are pairs.
    """
    if not (orderings > 0 and block > 0 and 0 <= floor <= 1):
        raise ValueError(
            "The orderings and the block must be positive, and the floor in [0, 1]."
        )
    vectors = Snapshot(tfidf_vectors(citations.filter(has_abstract())))
    neighbours = Snapshot(
        _rank_neighbours(_approximate_knn(vectors.rows, range(orderings), block, k), k)
    )
    if vectors.count <= block:
        return neighbours.rows
    is_sampled = (
        pmod(xxhash64(lit("sample"), "source_id"), vectors.count) < _SAMPLE_ROWS
    )
    with Snapshot(vectors.rows.filter(is_sampled)) as sample, Snapshot(
        _exact_knn(sample, vectors, k)
    ) as ground_truth:
        while not _meets_quality_threshold(
            floor, sample.rows, neighbours.rows, ground_truth.rows
        ):
            with neighbours:
                if 2 * orderings * block >= vectors.count:
                    return _exact_knn(vectors, vectors, k)
                candidates = _approximate_knn(
                    vectors.rows, range(orderings, 2 * orderings), block, k
                )
                neighbours = Snapshot(
                    _rank_neighbours(
                        candidates.unionByName(neighbours.rows.drop("neighbour_rank")),
                        k,
                    )
                )
            orderings *= 2
    return neighbours.rows


def tfidf_vectors(articles: DataFrame) -> DataFrame:
    """Return L2-normalized TF-IDF vectors as (source_id, terms, weights).

    Terms that cannot contribute to any cosine similarity are omitted.
    """
    terms = transform(article_words(), lambda word: xxhash64(word))
    docs = Snapshot(articles.select("source_id", terms.alias("terms")))
    doc_freqs = (
        docs.rows.select(explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("holders"))
    )
    term_freqs = (
        docs.rows.select("source_id", explode("terms").alias("term"))
        .groupBy("source_id", "term")
        .count()
    )
    weighted = join_lookup(
        term_freqs, doc_freqs.filter(col("holders") < docs.count), "term"
    ).withColumn("weight", col("count") * log(docs.count / col("holders")))
    vectors = weighted.groupBy("source_id").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length"),
        sort_array(
            collect_list(when(col("holders") > 1, struct("term", "weight")))
        ).alias("entries"),
    )
    return vectors.filter(size("entries") > 0).select(
        "source_id",
        col("entries.term").alias("terms"),
        transform("entries.weight", lambda weight: weight / col("length")).alias(
            "weights"
        ),
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.groupBy("source_id", "neighbour_id").agg(
        F.max("similarity").alias("similarity")
    )
    top_k = top_per_group(
        pairs, ["source_id"], [desc("similarity"), "neighbour_id"], k, "neighbour_rank"
    )
    return top_k.select("source_id", "neighbour_id", "neighbour_rank", "similarity")


def _approximate_knn(
    vectors: DataFrame, orderings: range, block: int, k: int
) -> DataFrame:
    """Return each article's top ``k`` neighbours within its block, for each of the given orderings."""
    blocked_vectors = vectors.join(
        _assign_blocks(vectors, orderings, block), "source_id"
    )
    return blocked_vectors.groupBy("ordering", "block").applyInArrow(
        lambda articles: _top_k_in_block(articles, k), _PAIRS_SCHEMA
    )


def _exact_knn(queries: Snapshot, vectors: Snapshot, k: int) -> DataFrame:
    """Return the exact top ``k`` neighbours by comparing each block of ``queries`` with each block of ``vectors``."""

    def top_k_in_tile(tile: pa.Table) -> pa.Table:
        ids = tile["source_id"]
        neighbours = _top_k_in_block(tile.take(pc.index_in(ids.unique(), ids)), k)
        return neighbours.filter(
            pc.is_in(
                neighbours["source_id"], ids.filter(tile["is_query"]).combine_chunks()
            )
        )

    def bucket_and_replicate(
        table: Snapshot, bucket_col: str, other_table: Snapshot, replica_col: str
    ) -> DataFrame:
        num_buckets, num_replicas = (
            side.count // _TILE_ROWS + 1 for side in (table, other_table)
        )
        columns = {
            bucket_col: pmod(xxhash64("source_id"), num_buckets),
            "is_query": lit(bucket_col == "query"),
        }
        return table.rows.withColumns(
            columns | {replica_col: explode(sequence(lit(0), lit(num_replicas - 1)))}
        )

    tiles = bucket_and_replicate(queries, "query", vectors, "block").unionByName(
        bucket_and_replicate(vectors, "block", queries, "query")
    )
    return _rank_neighbours(
        tiles.groupBy("query", "block").applyInArrow(top_k_in_tile, _PAIRS_SCHEMA), k
    )


def _meets_quality_threshold(
    floor: float, sample: DataFrame, neighbours: DataFrame, ground_truth: DataFrame
) -> bool:
    """Check whether the sample's similarities exceed ``floor`` times the ground truth by three standard errors."""
    ids = sample.select("source_id")
    achieved = neighbours.join(broadcast(ids), "source_id").select(
        "source_id", col("similarity").alias("lead")
    )
    negated_targets = ground_truth.select("source_id", -floor * col("similarity"))
    totals = (
        achieved.union(negated_targets)
        .union(ids.withColumn("lead", lit(0.0)))
        .groupBy("source_id")
        .sum("lead")
    )
    margins = np.sort([round(margin, 9) for _, margin in totals.collect()])
    return margins.mean() >= 3 * margins.std() / math.sqrt(len(margins))


def _assign_blocks(vectors: DataFrame, orderings: range, block_size: int) -> DataFrame:
    """Return (source_id, ordering, block), where a block is ``block_size`` consecutive articles in an ordering."""
    minhash_udf = arrow_udf(
        lambda terms, weights: _sample_weighted_terms(terms, weights, orderings),
        "array<array<bigint>>",
    )
    signatures = vectors.select(
        "source_id",
        posexplode(minhash_udf("terms", "weights")).alias("ordering", "draws"),
    )
    signatures = signatures.withColumn("ordering", col("ordering") + orderings.start)
    sort_keys = {f"draw_{n}": col("draws")[n] for n in range(_DRAWS_PER_ORDERING)}
    keyed = materialize(
        signatures.withColumns(
            sort_keys | {"lot": xxhash64("source_id", "ordering")}
        ).drop("draws")
    )
    ranked = with_lag_lead_cumsum(
        keyed, "ordering", [*sort_keys, "lot", "source_id"], addend=lit(1)
    )
    return ranked.select(
        "source_id", "ordering", ceil(col("running") / block_size).alias("block")
    )


def _sample_weighted_terms(
    terms: pa.Array, weights: pa.Array, orderings: range
) -> pa.Array:
    """Sample each vector's terms in proportion to their squared weight, sharing random values across vectors."""
    (flat_terms, rows), (flat_weights, _) = flatten_with_row_indices(
        terms
    ), flatten_with_row_indices(weights)
    unique_terms, inverse = np.unique(flat_terms, return_inverse=True)
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    samples = np.empty((len(terms), len(orderings) * _DRAWS_PER_ORDERING), np.int64)
    for i in range(samples.shape[1]):
        exp_keys = (
            -np.log(
                _hash_to_uniform(
                    unique_terms, orderings.start * _DRAWS_PER_ORDERING + i
                )
            )[inverse]
            / flat_weights**2
        )
        is_min = exp_keys == np.minimum.reduceat(exp_keys, row_starts)[rows]
        samples[rows[is_min], i] = flat_terms[is_min]
    per_ordering = pa.FixedSizeListArray.from_arrays(
        samples.ravel(), _DRAWS_PER_ORDERING
    )
    return pa.FixedSizeListArray.from_arrays(per_ordering, len(orderings)).cast(
        pa.list_(pa.list_(pa.int64()))
    )


def _hash_to_uniform(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Map each 64-bit hash to (0, 1) using multiply-shift hashing with a multiplier derived from ``seed``."""
    multiplier = np.random.SeedSequence(seed).generate_state(1, np.uint64) | 1
    return (((hashes.view(np.uint64) * multiplier) >> 12) + 0.5) / 2.0**52


def _top_k_in_block(block: pa.Table, k: int) -> pa.Table:
    (articles,) = block.sort_by("source_id").combine_chunks().to_batches()
    similarities = _pairwise_cosine_similarity(articles)
    np.fill_diagonal(similarities, 0)
    top_indices = np.argpartition(-similarities, min(k, len(articles) - 1), axis=1)[
        :, :k
    ]
    rows, columns = np.nonzero(
        np.take_along_axis(similarities, top_indices, axis=1) > 0
    )
    neighbour_indices = top_indices[rows, columns]
    ids = articles["source_id"]
    return pa.table(
        {
            "source_id": ids.take(rows),
            "neighbour_id": ids.take(neighbour_indices),
            "similarity": np.minimum(similarities[rows, neighbour_indices], 1.0),
        }
    )


def _pairwise_cosine_similarity(articles: pa.RecordBatch) -> np.ndarray:
    (terms, rows), (weights, _) = flatten_with_row_indices(
        articles["terms"]
    ), flatten_with_row_indices(articles["weights"])
    _, inverse, doc_freqs = np.unique(terms, return_inverse=True, return_counts=True)
    is_shared = doc_freqs > 1
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[inverse]
    similarities = np.zeros((len(articles), len(articles)))
    for start in range(0, is_shared.sum(), _TERMS_PER_STEP):
        in_chunk = (columns >= start) & (columns < start + _TERMS_PER_STEP)
        matrix = np.zeros(
            (len(articles), min(_TERMS_PER_STEP, is_shared.sum() - start))
        )
        matrix[rows[in_chunk], columns[in_chunk] - start] = weights[in_chunk]
        similarities += matrix @ matrix.T
    return similarities
