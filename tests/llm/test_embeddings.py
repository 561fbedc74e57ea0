import math

import numpy as np
import pytest

from citelake.llm import embeddings, queries
from tests.llm.corpus import reference_components, table, with_conflicting_columns
from tests.support.compare import assert_same_rows


def make_vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_by_cosine(vectors, cosines, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force(vectors):
    vectors = l2_normalize(vectors.astype(np.float32).astype(float))
    components = reference_components(
        range(len(vectors)),
        np.argwhere(np.triu(vectors @ vectors.T >= 0.9, 1)).tolist(),
    )
    return [
        (node, degree, root, node == root)
        for node, (root, degree) in components.items()
    ]


def test_handles_clusters_exact_duplicates_and_invalid_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 32)
    rng = np.random.default_rng(0)
    centroid = rng.normal(size=16)
    core = centroid + 0.02 * rng.normal(size=(80, 16))
    border = centroid + 0.35 * rng.normal(size=(30, 16))
    vectors = np.vstack(
        [
            rng.normal(size=(60, 16)),
            core,
            border,
            [centroid] * 30,
            [3 * centroid],
            [border[0]] * 2,
        ]
    )
    rows = list(enumerate(vectors.tolist()))
    invalid = [
        None,
        [],
        [0.0] * 16,
        [math.nan] * 16,
        [math.inf] * 16,
        [None, *centroid[1:].tolist()],
    ] * 2
    edge_cases = list(
        enumerate([*invalid, centroid[:15].tolist(), [*centroid.tolist(), 0.0]], 1000)
    )
    actual = embeddings.semantic_duplicates(
        make_vectors(spark, [*rows, *rows[:70], *edge_cases, (None, rows[0][1])]),
        probes=8,
    )
    assert_same_rows(
        actual, brute_force(vectors) + [(node, 0, node, True) for node, _ in edge_cases]
    )


def test_recall_of_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(10_000, 64)))
    rotated = rotate_by_cosine(
        originals, np.where(np.arange(10_000) < 9_000, 0.901, 0.899)[:, None], rng
    )
    df = make_vectors(spark, list(enumerate(np.vstack([originals, rotated]).tolist())))
    actual = embeddings.semantic_duplicates(df)
    assert actual.filter("n_links > 0 AND vec_id % 10000 >= 9000").count() == 0
    assert actual.filter("NOT kept").count() >= 0.95 * 9_000
    assert 0.95 <= embeddings.measure_recall(df, actual) <= 1


def test_mixed_dimension_vectors_match_despite_differing_prefixes(spark):
    rng = np.random.default_rng(3)
    rows = list(enumerate(rng.normal(size=(2_000, 32)).tolist()))
    for start_id, count, dim in [(10_000, 700, 96), (20_000, 5, 128)]:
        originals = rng.normal(size=(count, dim)) * np.where(
            np.arange(dim) < 32, 0.1, 1
        )
        near_duplicates = originals * np.where(np.arange(dim) < 32, -1, 1)
        rows += enumerate(np.vstack([originals, near_duplicates]).tolist(), start_id)
    dropped = (
        embeddings.semantic_duplicates(make_vectors(spark, rows))
        .filter("NOT kept")
        .collect()
    )
    pairs = {(row.component_id, row.vec_id, row.n_links) for row in dropped}
    common = {(n, n + 700, 1) for n in range(10_000, 10_700)}
    rare = {(n, n + 5, 1) for n in range(20_000, 20_005)}
    assert len(pairs & common) >= 0.95 * len(common)
    assert pairs - common == rare


@pytest.mark.parametrize(("cells", "width"), [(50, 64), (12_500, 64), (4_000, 384)])
def test_recall_does_not_degrade_with_more_cells(cells, width):
    rng = np.random.default_rng(2)
    centroids, sample, holdout = (
        l2_normalize(rng.normal(size=(count, width))) for count in (cells, 4_000, 1_500)
    )
    probes = embeddings.probes_for_recall(sample, centroids, 0.9, 0.95)
    left, right = (
        (side @ centroids.T).argsort()[:, -probes:]
        for side in (holdout, rotate_by_cosine(holdout, 0.9, rng))
    )
    assert probes < 15
    assert (left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).mean() >= 0.93


def test_empty_and_single_row_tables(spark):
    assert embeddings.semantic_duplicates(make_vectors(spark, [])).count() == 0
    assert_same_rows(
        embeddings.semantic_duplicates(make_vectors(spark, [(4, [1.0])])),
        [(4, 0, 4, True)],
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(table(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force(np.array([row["embedding"] for row in rows]))
    assert_same_rows(queries.embedding_duplicates(spark, sample_dir), expected)
