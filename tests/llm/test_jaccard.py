from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from citelake.llm import jaccard, linking, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    make_documents,
    apply_random_edits,
    table,
    words,
)
from tests.support.compare import assert_same_rows


def brute_force(rows, shingle_size, threshold):
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if not a.isdisjoint(b)
        and len(a & b) >= threshold * (len(a) + len(b) - len(a & b))
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), *component_info)
        for doc_id, component_info in reference_components(shingle_sets, edges).items()
    ]


def make_near_duplicates(rng):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "X",
        "x\n",
        "a b",
        "A  B",
        "b a",
        "é",
        "É",
        "word " * 100_000,
        "word " * 7,
    ]
    for num_words, num_variants in ((8, 6), (15, 8), (40, 12), (150, 40), (2000, 4)):
        original = words(rng, num_words)
        texts += [
            " ".join(
                apply_random_edits(rng, original, rng.randint(0, 1 + num_words // 50))
            )
            for _ in range(num_variants)
        ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 400), st.integers(30, 99), st.floats(0, 1), st.integers(0, 1 << 30)
)
def test_sets_at_threshold_share_a_signature(
    intersection_size, threshold_pct, split_ratio, seed
):
    scheme = jaccard.PartEnum(3, Fraction(threshold_pct, 100))
    num_differences = intersection_size * (100 - threshold_pct) // threshold_pct
    items = (
        np.random.default_rng(seed)
        .integers(1 << 63, size=intersection_size + num_differences)
        .astype(np.uint64)
    )
    num_left_only = round(split_ratio * num_differences)
    left_signatures = scheme.signatures(items[: num_left_only + intersection_size])
    right_signatures = scheme.signatures(items[num_left_only:])
    assert not num_differences or len(np.intersect1d(left_signatures, right_signatures))


def test_join_matches_brute_force(spark):
    rows = make_near_duplicates(Random(0))
    result_df = jaccard.jaccard_join(
        make_documents(spark, [*rows, *rows[:9], (None, rows[0][1])])
    )
    assert_same_rows(result_df, brute_force(rows, 5, Fraction(4, 5)))


def test_splitting_large_groups_into_blocks_preserves_exact_counts(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 6)
    rows = make_near_duplicates(Random(1))
    assert_same_rows(
        jaccard.jaccard_join(make_documents(spark, rows), 3, 0.9),
        brute_force(rows, 3, Fraction(9, 10)),
    )


def test_clique_links_are_counted_without_pairwise_comparisons(spark):
    def fail_if_called(left, right):
        raise AssertionError

    nodes_df = spark.range(5, 50_005).selectExpr(
        "id AS node", "2L AS weight", "array(1L, 2L) AS groups", "7L AS clique"
    )
    result_df = linking.link_groups(
        nodes_df.withColumn("payload", lit(0)), fail_if_called, lit(0.001)
    )
    assert_same_rows(
        result_df.groupBy("n_links", "component_id").count(), [(99_998, 5, 50_000)]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.jaccard_join(make_documents(spark, [])).count() == 0


def test_zero_threshold_raises_value_error(spark):
    with pytest.raises(ValueError):
        jaccard.jaccard_join(make_documents(spark, []), threshold=0)


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    assert_same_rows(
        queries.similar_documents(spark, sample_dir),
        brute_force(rows, 3, Fraction(9, 10)),
    )
