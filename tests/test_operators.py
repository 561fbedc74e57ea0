"""Test skew-resistant operators against brute-force results, using input that triggers their skew handling."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from citelake.operators import graphs, joins, pairs, similar_sets
from citelake.operators.communities import communities
from citelake.operators.ranking import with_lag_lead_cumsum
from citelake.sources.scratch import Snapshot, materialize
from tests.support import plain
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows


@pytest.fixture
def unmerged(spark):
    """Return a session with partition coalescing and auto-broadcast disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(pairs, "SHORT_LIST", 3)
    monkeypatch.setattr(pairs, "TILE", 4)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame materialized during the test."""
    plans, original_init = [], Snapshot.__init__

    def capture_plan(self, df, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(self, df, **metrics)

    monkeypatch.setattr(Snapshot, "__init__", capture_plan)
    return plans


def get_sorted_groups(df):
    groups = defaultdict(list)
    for member, label in df.collect():
        groups[label].append(member)
    return sorted(map(sorted, groups.values()))


def test_lag_lead_cumsum_matches_window_functions_when_hot_key_is_split(
    unmerged, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    rng = Random(0)
    data = [
        (rng.choice(["hot", "hot", "warm", f"k{n % 90}"]), n, rng.choice([None, 1, 2]))
        for n in range(600)
    ]
    df = create_df(unmerged, "key string, turn int, value int", data)
    addend = col("turn") % 3
    window = Window.partitionBy("key").orderBy("turn")
    functions = lag("value"), lead("value"), F.sum(addend)
    expected_df = df.select("*", *(function.over(window) for function in functions))
    assert set(joins.find_hot_keys(df, "key")) == {"hot", "warm"}
    actual_df = with_lag_lead_cumsum(
        df.union(df), "key", ["turn"], neighbour=col("value"), addend=addend
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_frequent_key_sketch_excludes_nulls(unmerged, ansi):
    unmerged.conf.set("spark.sql.ansi.enabled", ansi)
    df = create_df(unmerged, "key string", [("a",), ("a",), ("b",), (None,)])
    assert joins.sketch_frequent_keys(df, "key", most=1, counters=16).first() == (
        [("a", 2)],
        3,
    )


def test_salted_join_distributes_hot_key_and_preserves_all_rows(unmerged):
    key = when(col("id") % 3 == 0, 0).when(col("id") > 10, col("id"))
    df = unmerged.range(300_000).select(key.alias("key"), "id")
    lookup_df = unmerged.range(200_000).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    joined_df = joins.join_salted(df, lookup_df, "key", how="left")

    aggregations = count("*"), F.sum("value"), F.sum("id")
    assert_same_rows(
        joined_df.agg(*aggregations),
        df.join(lookup_df, "key", "left").agg(*aggregations),
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 75_000
    )


def test_lookup_join_triggers_aqe_skew_join_unlike_regular_join(unmerged):
    unmerged.conf.set("spark.sql.shuffle.partitions", "32")
    unmerged.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    unmerged.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    payload = sha2(col("id").cast("string"), 256)
    df = unmerged.range(0, 30_000, 1, 8).select(key.alias("key"), payload.alias("load"))
    counts_df = df.groupBy("key").count()

    def uses_skew_join(joined_df):
        result_df = (
            joined_df.groupBy("key")
            .agg(F.max("load"), F.max("count").alias("rows"))
            .filter("rows > 1")
        )
        assert result_df.collect()[0].rows == 10_000
        return "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(joins.join_lookup(df, counts_df, "key"))
    assert not uses_skew_join(df.join(counts_df, "key"))


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_cooccurrence_counts_are_exact_for_any_basket_size(
    spark, tiny_tiles, min_shared
):
    rng = Random(min_shared)
    member_lists = [
        rng.sample(range(30), rng.choice([0, 1, 2, 3, 3, 5, 9, 14])) for _ in range(30)
    ]
    member_lists += [[90, 91, 92, 93, 1]] * 2 + [None]
    weights = defaultdict(list)
    for weight, members in enumerate(member_lists):
        for pair in combinations(sorted(members or []), 2):
            weights[pair].append(weight)
    member_counts = Counter(
        member for members in member_lists for member in members or []
    )
    schema = "source_id int, members array<int>, total int, top int"
    df = create_df(
        spark, schema, [(n, members, n, n) for n, members in enumerate(member_lists)]
    )

    baskets = pairs.Baskets(df, {"total": F.sum, "top": F.max})

    pair_counts_df = baskets.with_member_counts(baskets.pairs(min_shared))
    actual_df = pair_counts_df.select(
        "a", "b", "shared", "total", "top", "lists_a", "lists_b"
    )
    expected = [
        (a, b, len(w), sum(w), max(w), member_counts[a], member_counts[b])
        for (a, b), w in weights.items()
        if len(w) >= min_shared
    ]
    assert_same_rows(actual_df, expected)


def test_single_large_basket_avoids_pair_explosion(spark):
    size = 40_000
    baskets = [(-1, list(range(size)))] + [(n, [n, n + 1]) for n in range(0, size, 2)]
    actual_df = pairs.Baskets(
        create_df(spark, "source_id int, members array<int>", baskets)
    ).pairs(min_shared=2)
    assert_same_rows(actual_df, [(n, n + 1, 2) for n in range(0, size, 2)])


@pytest.mark.parametrize(
    "threshold, min_size", [(Fraction(3, 5), 3), (Fraction(1, 2), 1)]
)
def test_similar_sets_match_brute_force_jaccard(
    spark, tiny_tiles, monkeypatch, threshold, min_size
):
    monkeypatch.setattr(similar_sets, "LONG_SET", 7)
    rng = Random(0)
    sets = (
        [set(rng.sample(range(14), rng.randint(0, 11))) for _ in range(80)]
        + [{1, 2, 3}] * 10
        + [{1, 2, 3, 4, 5}]
    )
    expected = [
        (m, n, len(a & b), len(a & b) / len(a | b))
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size
        and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    df = create_df(
        spark,
        "id int, items array<int>",
        [(n, list(items)) for n, items in enumerate(sets)],
    )
    assert_same_rows(similar_sets.similar_sets(df, threshold, min_size), expected)


def test_pair_generation_avoids_broadcast_when_small_file_explodes_to_many_rows(
    spark, tiny_tiles, stored_plans
):
    df = materialize(spark.range(6).withColumn("groups", sequence(lit(1), lit(500))))
    actual_df = materialize(
        pairs.pairs_in_groups(
            df.select("id", explode("groups").alias("group")), "group", "id"
        )
    )
    assert_same_rows(
        actual_df,
        [
            (group, a, b)
            for group in range(1, 501)
            for a, b in combinations(range(6), 2)
        ],
    )
    assert not any("Broadcast" in plan for plan in stored_plans)


@pytest.mark.parametrize(
    "broadcast_bytes, keys", [(0, set()), (joins.MAX_BROADCAST_BYTES, {"item"})]
)
def test_similar_sets_broadcast_only_small_vocabulary(
    spark, monkeypatch, stored_plans, broadcast_bytes, keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df = create_df(
        spark,
        "id int, items array<int>",
        [(1, [1, 2, 3]), (2, [1, 2, 3]), (3, [1, 2, 3, 4]), (4, [4, 5, 6])],
    )
    actual_df = materialize(
        similar_sets.similar_sets(materialize(df), Fraction(3, 5), 3)
    )
    assert_same_rows(actual_df, [(1, 2, 3, 1.0), (1, 3, 3, 0.75), (2, 3, 3, 0.75)])
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(stored_plans))) == keys


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_connected_components_of_chain_star_cycle_and_self_loop(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 110)]
        + [(200, 201), (201, 200), (300, 300)]
    )
    actual_df = graphs.connected_components(create_df(spark, "a int, b int", edges))
    assert get_sorted_groups(actual_df) == sorted(
        map(sorted, plain.find_connected_components([set(edge) for edge in edges]))
    )


def test_ancestors_handles_long_chains_and_cycles(spark):
    edges = [(n, n + 1) for n in range(20)] + [(20, None), (30, 31), (31, 30)]
    expected = [(m, n) for m in range(21) for n in range(m, 21)] + [
        (m, n) for m in (30, 31) for n in (30, 31)
    ]
    assert_same_rows(
        graphs.ancestors(create_df(spark, "node int, parent int", edges)), expected
    )


def test_communities_are_not_merged_by_single_bridge_or_large_group(spark):
    groups = [
        "abc",
        "abd",
        "acd",
        "bcd",
        "wxy",
        "wxz",
        "wyz",
        "xyz",
        "aw",
        "abcdwxyz",
        "s",
    ]
    rows = [(n, member) for n, group in enumerate(groups) for member in group]
    memberships_df = create_df(spark, "group int, member string", rows)
    assert get_sorted_groups(communities(memberships_df)) == [
        list("abcd"),
        ["s"],
        list("wxyz"),
    ]


def test_community_labels_converge_to_local_optimum(spark):
    rng = Random(0)
    groups = [rng.sample(range(25), rng.choice([2, 2, 3, 5])) for _ in range(30)]
    df = create_df(
        spark,
        "group int, member int",
        [(n, member) for n, group in enumerate(groups) for member in group],
    )
    labels = dict(communities(df).collect())
    volumes = Counter(labels[member] for group in groups for member in group)
    for member, current_label in labels.items():
        label_weights = Counter()
        for group in (group for group in groups if member in group):
            counts = Counter(labels[other] for other in group)
            for candidate in {
                current_label,
                max(counts, key=lambda label: (counts[label], label)),
            }:
                label_weights[candidate] += Fraction(
                    counts[candidate] - (candidate == current_label), len(group) - 1
                )
        degree = sum(member in group for group in groups)
        for candidate, weight in label_weights.items():
            null_model_gain = Fraction(
                degree * (volumes[candidate] - volumes[current_label] + degree),
                volumes.total(),
            )
            assert weight - label_weights[current_label] <= max(null_model_gain, 0)


def test_converged_groups_are_not_rematerialized_in_later_iterations(
    spark, monkeypatch
):
    rng = Random(0)
    active_rows = [
        (n, member)
        for n in range(12)
        for member in rng.sample(range(12), rng.choice([2, 3]))
    ]
    data = (
        active_rows
        + [(n, n) for n in range(100, 500)]
        + [(None, 0), (None, 1), (None, 50), (0, None), active_rows[0]]
    )
    memberships_df = create_df(spark, "group int, member int", data)
    row_counts, original_init = [], Snapshot.__init__

    def capture_row_count(self, df, **metrics):
        original_init(self, df, **metrics)
        row_counts.append(self.count)

    monkeypatch.setattr(Snapshot, "__init__", capture_row_count)
    incremental_df = communities(memberships_df)
    assert sum(row_counts) < 5 * len(data)
    monkeypatch.setattr("citelake.operators.communities.FEW_ROWS", 0)
    assert get_sorted_groups(incremental_df) == get_sorted_groups(
        communities(memberships_df)
    )


@pytest.mark.parametrize("size", [22, 60])
def test_large_dissimilar_sets_produce_few_candidate_pairs(spark, size):
    rng = Random(size)
    sets_df = create_df(
        spark,
        "items array<int>",
        [(sorted(rng.sample(range(5000), size)),) for _ in range(1000)],
    )
    signatures_df = similar_sets.signatures(
        sets_df.select(struct("items").alias("set")), Fraction(3, 5), 3, longest=60
    )
    assert (
        signatures_df.groupBy("signature")
        .count()
        .selectExpr("sum(count * (count - 1) / 2)")
        .first()[0]
        < 1000
    )


def test_salting_hot_keys_does_not_change_pairs_or_similar_sets(
    spark, tiny_tiles, monkeypatch
):
    rows = [(n, [0, 1, 2, 3, 4 + n % 7 * (n % 3 == 0)]) for n in range(30)]

    def run_operators():
        pairs_df = pairs.Baskets(
            create_df(spark, "source_id int, members array<int>", rows)
        ).pairs(2)
        return pairs_df, similar_sets.similar_sets(
            create_df(spark, "id int, items array<int>", rows), Fraction(3, 5), 3
        )

    unsalted_dfs = run_operators()
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 2)
    for actual_df, expected_df in zip(run_operators(), unsalted_dfs):
        assert "_salt" in actual_df._jdf.queryExecution().optimizedPlan().toString()
        assert_same_rows(actual_df, expected_df)
