"""Semantic deduplication of embeddings.

Based on Abbas et al., "SemDeDup" (2023): spherical k-means partitions the vectors into Voronoi cells, and only
vectors in the same cell are compared. This implementation assigns each vector to several nearby cells (multi-probe)
to find pairs that cross a cell boundary. More cells mean more boundaries, so the probe count is calibrated per table.
Vectors of different dimensions never match, so each dimension is indexed and calibrated separately.
Use :func:`measure_recall` to estimate how many pairs are missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from citelake.llm import batches as B
from citelake.llm.linking import BLOCK_ROWS, ExactDuplicates, link_groups
from citelake.llm.training import bounded_sample
from citelake.sources.scratch import Snapshot, materialize, scratch_scope, self_cleaning

# Number of cosine similarities held in memory at once when comparing vectors with all centroids.
_PRODUCT_SIZE = 4 << 20

_POINTS_PER_CENTROID = 8

_CALIBRATION_PAIRS = 4000


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension and return them as the rows of a float64 matrix."""
    values, offsets = B.flatten_list_array(vectors)
    dims = np.diff(offsets)
    values = values / np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]).astype(np.float64), dims
    )
    values /= np.repeat(np.sqrt(B.segment_sums(values * values, offsets)), dims)
    return values.reshape(len(dims), -1)


def _meets_cosine_threshold(
    threshold: float, left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    matches = np.zeros((len(left), len(right)), bool)
    left_dims, right_dims = (
        np.diff(B.flatten_list_array(side)[1]) for side in (left, right)
    )
    for dim in np.intersect1d(left_dims, right_dims):
        left_mask = left_dims == dim
        right_mask = right_dims == dim
        cosines = (
            _normalize_vectors(left.filter(left_mask))
            @ _normalize_vectors(right.filter(right_mask)).T
        )
        matches[left_mask[:, None] & right_mask] = (cosines >= threshold).ravel()
    return matches


def _nearest(points: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` nearest centroids for each point."""
    nearest = []
    for block in np.array_split(
        points, math.ceil(len(points) * len(centroids) / _PRODUCT_SIZE)
    ):
        cosines = block.astype(np.float32) @ centroids.astype(np.float32).T
        top_k = (
            cosines.argmax(axis=1)[:, None]
            if count == 1
            else np.argpartition(cosines, -count)[:, -count:].copy()
        )
        nearest.append(top_k)
    return np.concatenate(nearest)


def spherical_kmeans(
    points: np.ndarray, max_cells: int, merge_threshold: float, tolerance: float = 1e-3
) -> np.ndarray:
    """Fit up to ``max_cells`` unit centroids, iterating while the mean cosine improves by more than ``tolerance``.

    Seeds with cosine similarity above ``merge_threshold`` are deduplicated, so a large cluster of near-duplicates
    gets a single centroid.
    """
    seeds = points[np.random.default_rng(0).permutation(len(points))[:max_cells]]
    centroids = seeds[
        [not (seeds[:i] @ seed > merge_threshold).any() for i, seed in enumerate(seeds)]
    ]
    score, prev_score = 0.0, -1.0
    while score - prev_score > tolerance:
        sums = np.zeros(centroids.shape)
        np.add.at(sums, _nearest(points, centroids, 1)[:, 0], points)
        norms = np.linalg.norm(sums, axis=1)
        centroids = np.divide(
            sums, norms[:, None], out=centroids, where=norms[:, None] > 0
        )
        score, prev_score = norms.sum() / len(points), score
    return centroids


def probes_for_recall(
    points: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> int:
    """Return the minimum probe count at which a ``recall`` fraction of worst-case pairs share a cell.

    Worst-case pairs have a cosine similarity of exactly ``threshold``. They are generated by rotating the unit
    vectors in ``points`` by the corresponding angle in random directions.
    """
    if not len(points) or points.shape[1] < 2:
        return 1
    rng = np.random.default_rng(0)
    required_probes = []
    sample = points[rng.integers(len(points), size=_CALIBRATION_PAIRS)]
    for block in np.array_split(
        sample, math.ceil(len(sample) * len(centroids) / _PRODUCT_SIZE)
    ):
        orthogonal = rng.normal(size=block.shape)
        orthogonal -= np.einsum("ij,ij->i", orthogonal, block)[:, None] * block
        orthogonal *= math.sqrt(1 - threshold**2) / np.linalg.norm(
            orthogonal, axis=1, keepdims=True
        )
        ranks = [
            (-side @ centroids.T).argsort().argsort()
            for side in (block, threshold * block + orthogonal)
        ]
        required_probes.append(np.maximum(*ranks).min(axis=1) + 1)
    return int(np.quantile(np.concatenate(required_probes), recall, method="higher"))


class _CellIndex:
    """K-means index for one vector dimension. Tracks dense cells, with at least half a block near the centroid."""

    def __init__(
        self,
        sample: pa.Table,
        population: int,
        threshold: float,
        probes: int,
        recall: float,
    ) -> None:
        points = _normalize_vectors(sample["payload"])
        # Target half a block per cell for small tables; for large ones, balance assignment and comparison costs.
        n_cells = min(
            2 * probes * population / BLOCK_ROWS, probes * math.sqrt(population)
        )
        n_cells = math.ceil(min(n_cells, len(points) / _POINTS_PER_CENTROID))
        # Centroids are biased towards their training points, so calibrate on a holdout set.
        holdout_size = min(len(points) // 10, _CALIBRATION_PAIRS)
        holdout_points, train_points = np.split(
            np.random.default_rng(0).permutation(points), [holdout_size]
        )
        self.centroids = spherical_kmeans(train_points, n_cells, threshold)
        probes = max(
            probes, probes_for_recall(holdout_points, self.centroids, threshold, recall)
        )
        self.probes = min(probes, len(self.centroids))
        # Any two vectors within half the threshold angle of a centroid (the cell's core) are guaranteed to match.
        self.core = math.sqrt((1 + threshold) / 2) + 1e-9
        nearest_cell = _nearest(points, self.centroids, 1)[:, 0]
        in_core = (
            np.einsum("ij,ij->i", points, self.centroids[nearest_cell]) >= self.core
        )
        core_sizes = (
            np.bincount(nearest_cell[in_core], minlength=len(self.centroids))
            * population
            / len(points)
        )
        self.crowded = np.flatnonzero(core_sizes >= BLOCK_ROWS / 2)

    def assign(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest cells and the dense cell whose core contains it (-1 if none)."""
        points = _normalize_vectors(vectors)
        cells = _nearest(points, self.centroids, self.probes)
        clique = np.full(len(points), -1)
        for cell in cells.T:
            in_core = np.einsum("ij,ij->i", points, self.centroids[cell]) >= self.core
            clique = np.maximum(
                clique, np.where(in_core & np.isin(cell, self.crowded), cell, -1)
            )
        return cells, clique


def _assign_cells(
    fitted: dict[int, _CellIndex], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``groups`` and ``clique`` IDs, namespaced by dimension. A dimension with no fitted index is one group."""
    for batch in batches:
        dims = np.diff(B.flatten_list_array(batch["payload"])[1])
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            if dim in fitted:
                cells, clique = fitted[dim].assign(rows["payload"])
            else:
                cells = np.zeros((len(rows), 1), np.int64)
                clique = np.full(len(rows), -1)
            groups = B.build_list_array(
                dim << 32 | cells.ravel(), np.arange(len(rows) + 1) * cells.shape[1]
            )
            cliques = pa.array(dim << 32 | clique, mask=clique < 0)
            yield rows.append_column("groups", groups).append_column("clique", cliques)


def _hash_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, offsets = B.flatten_list_array(batch["payload"])
        digests = [
            xxhash.xxh3_128_hexdigest(vec) if len(vec) else None
            for vec in np.split(values, offsets[1:-1])
        ]
        yield pa.record_batch(
            {"node": batch["node"], "digest": pa.array(digests, pa.string())}
        )


def _to_node_payloads(vectors: DataFrame) -> DataFrame:
    payload = when(_is_valid_vector(col("embedding")), col("embedding"))
    return vectors.select(
        col("vec_id").cast("long").alias("node"), payload.alias("payload")
    )


@self_cleaning
def semantic_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    probes: int = 5,
    sample_rows: int = 100_000,
    recall: float = 0.95,
) -> DataFrame:
    """Find near-duplicates among (vec_id, embedding) rows and return (vec_id, n_links, component_id, kept).

    Two vectors are linked if they share a probed cell and their double-precision cosine similarity is at least
    ``threshold``. ``component_id`` is the smallest ID in the connected component, and that vector is marked ``kept``.
    Cells are fitted per dimension on at most ``sample_rows`` vectors, with at most one cell per eight sampled vectors.
    Each vector is assigned to ``probes`` cells, or more if needed to reach the target ``recall`` for pairs exactly
    at the threshold. If all vectors of a dimension fit in one block, they are compared exhaustively.

    Vectors that are null, empty, all zero or contain null or non-finite values are never linked, nor are vectors of
    different dimensions. Rows with a null ID are dropped. Rows with the same ID are assumed to be duplicates and
    produce one output row.
    """
    if not (0 < threshold <= 1 and 0 <= recall <= 1):
        raise ValueError("The threshold must be in (0, 1], and the recall in [0, 1].")
    nodes = _to_node_payloads(vectors)
    digests = Snapshot(nodes.mapInArrow(_hash_payloads, "node long, digest string"))
    duplicates = ExactDuplicates(digests.rows)
    distinct = duplicates.representatives(nodes.filter(col("payload").isNotNull()))
    counts_by_dim = dict(distinct.groupBy(size("payload")).count().collect())
    if not counts_by_dim:
        return _format_dedup_result(
            duplicates.expand(
                distinct.selectExpr("node", "0L AS n_links", "node AS component_id")
            )
        )
    indexes = {}
    for dim, population in counts_by_dim.items():
        if population > BLOCK_ROWS:
            with bounded_sample(
                distinct.filter(size("payload") == dim), sample_rows, "node", population
            ) as sample:
                indexes[dim] = _CellIndex(
                    sample.rows.toArrow().sort_by("node"),
                    population,
                    threshold,
                    probes,
                    recall,
                )
    schema = f"{distinct.schema.toDDL()}, groups array<long>, clique long"
    assigned = distinct.mapInArrow(partial(_assign_cells, indexes), schema)
    linked = link_groups(
        materialize(assigned),
        partial(_meets_cosine_threshold, threshold),
        lit(1 / BLOCK_ROWS),
    )
    return _format_dedup_result(duplicates.expand(linked))


def _format_dedup_result(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "node AS vec_id", "n_links", "component_id", "node = component_id AS kept"
    )


def measure_recall(
    vectors: DataFrame, result: DataFrame, threshold: float = 0.9, every: int = 50
) -> float:
    """Estimate the link recall of ``result``, using vectors whose ID is divisible by ``every`` as queries.

    Ground truth comes from a blockwise brute-force comparison of the queries against all vectors. Recall is 1 if
    there are no true links.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        queries = tile.filter(is_query)
        targets = tile.filter(~is_query)
        matches = _meets_cosine_threshold(
            threshold, queries["payload"], targets["payload"]
        )
        return pa.table(
            {
                "links": [
                    (
                        matches
                        & (
                            queries["node"].to_numpy()[:, None]
                            != targets["node"].to_numpy()
                        )
                    ).sum()
                ]
            }
        )

    def assign_tiles(
        table: Snapshot, key: str, other_table: Snapshot, other_key: str
    ) -> DataFrame:
        n_blocks, n_other_blocks = (
            side.count // BLOCK_ROWS + 1 for side in (table, other_table)
        )
        df = table.rows.withColumns(
            {key: pmod(xxhash64("node"), n_blocks), "is_query": lit(key == "query")}
        )
        return df.withColumn(
            other_key, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )

    with scratch_scope():
        corpus = Snapshot(_to_node_payloads(vectors).dropna().dropDuplicates(["node"]))
        queries = Snapshot(corpus.rows.filter(col("node") % every == 0))
        tiles = assign_tiles(queries, "query", corpus, "block").unionByName(
            assign_tiles(corpus, "block", queries, "query")
        )
        n_true = (
            tiles.groupBy("query", "block")
            .applyInArrow(count_links, "links long")
            .agg(F.sum("links"))
            .first()[0]
        )
    return (
        result.filter(col("vec_id") % every == 0).agg(F.sum("n_links")).first()[0]
        / n_true
        if n_true
        else 1.0
    )
