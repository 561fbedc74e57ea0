"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared scratch storage, which truncates the lineage and limits the work lost
with an executor to one iteration. A node's neighbours are only aggregated or joined, never collected into an
adjacency list, and joins on high-degree nodes are salted.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from citelake.operators.joins import Lookup, join_lookup
from citelake.sources.scratch import (
    Snapshot,
    materialize,
    create_scratch_folder,
    self_cleaning,
)


@self_cleaning
def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the undirected edges (a, b), using a member node as component ID.

    Each iteration merges every node into the neighbour with the lowest pseudo-random priority. This shrinks any
    graph, including long chains, by a constant factor, so it takes O(log n) progressively cheaper iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The first iteration orders
    by node ID instead, which immediately resolves components given as edges to their smallest node.
    """
    mappings: list[Lookup] = []
    graph = Snapshot(edges.select("a", "b"))
    while graph.count or not mappings:
        mappings.append(Lookup(_min_neighbours(graph.rows, seed=len(mappings)), "node"))
        contracted = Snapshot(_contract(graph.rows, mappings[-1]))
        graph.discard()
        graph = contracted
    return reduce(_compose_component_mappings, reversed(mappings)).rows


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    priorities = {
        endpoint: xxhash64(lit(seed), endpoint) if seed else lit(0)
        for endpoint in ("a", "b")
    }
    min_endpoint = least(
        *(
            struct(priority, col(name).alias("node"))
            for name, priority in priorities.items()
        )
    )
    candidates = edges.select(
        min_endpoint.alias("offer"), explode(array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract(edges: DataFrame, mapping: Lookup) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = mapping.join(edges.withColumnRenamed(endpoint, "node"), skewed=True)
        edges = edges.drop("node").withColumnRenamed("component", endpoint)
    cross_edges = edges.filter(col("a") != col("b"))
    return cross_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _compose_component_mappings(later: Lookup, earlier: Lookup) -> Lookup:
    """Map each node of an earlier iteration to the component assigned by the later iterations."""
    joined = later.join(earlier.rows.toDF("member", "node"), "left", skewed=True)
    return Lookup(
        joined.select("member", coalesce("component", "node")).toDF(
            "node", "component"
        ),
        "node",
    )


@contextmanager
def _cache_partitioned_by(stored: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache a materialized table, partitioned and sorted by a non-skewed key, to avoid a shuffle per iteration."""
    cached = stored.repartition(key).sortWithinPartitions(key).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


@self_cleaning
def hop_distances(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Return (member, distance) for all members reachable from ``origins``, where sharing a group is one hop.

    ``memberships`` is a materialized table of (group, member). The breadth-first search alternates between members
    and groups, so its cost is linear rather than quadratic in group size. Each iteration rereads only the last
    two frontiers.
    """
    spark = memberships.sparkSession
    levels_path = create_scratch_folder(memberships.sparkSession, "levels")
    frontier = previous = Lookup(origins.select("member"), "member")
    for distance in itertools.count():
        distances = frontier.rows.withColumn("distance", lit(distance))
        if not frontier.count:
            return spark.read.schema(distances.schema).parquet(levels_path)
        distances.write.mode("append").parquet(levels_path)
        groups = (
            frontier.join(memberships, "left_semi", skewed=True)
            .select("group")
            .distinct()
        )
        neighbours = (
            join_lookup(memberships, groups, "group", how="left_semi")
            .select("member")
            .distinct()
        )
        # A neighbour of the frontier can only be in the previous, current or next level.
        next_frontier = Lookup(
            neighbours.join(frontier.rows.union(previous.rows), "member", "left_anti"),
            "member",
        )
        if previous is not frontier:
            previous.discard()
        previous, frontier = frontier, next_frontier


@self_cleaning
def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute PageRank as (node, score) from distinct edges (source, target), within a relative ``tolerance``.

    Every node starts with a residual of 1 and propagates ``damping`` times its residual in each iteration. The
    accumulated totals, normalized to sum to 1, equal PageRank with the score of dangling nodes distributed
    uniformly. Once no residual exceeds ``tolerance``, all further iterations combined would increase any total
    by less than that fraction.
    """
    source_weights = edges.groupBy("source").agg((damping / count("*")).alias("share"))
    weighted_edges = materialize(
        join_lookup(edges, source_weights, "source").withColumnRenamed("source", "node")
    )
    metrics = {"largest": F.max("amount"), "sum": F.sum("total")}
    state = Snapshot(
        nodes.select("node", lit(1.0).alias("amount"), lit(1.0).alias("total")),
        **metrics,
    )
    with _cache_partitioned_by(weighted_edges, "node") as cached_edges:
        while (state.metrics["largest"] or 0.0) > tolerance:
            contrib = col("amount") * col("share")
            contribs = cached_edges.join(
                state.rows.filter("amount > 0"), "node"
            ).select("target", contrib, contrib)
            by_node = (
                state.rows.withColumn("amount", lit(0.0))
                .union(contribs)
                .groupBy("node")
            )
            with state:
                state = Snapshot(
                    by_node.agg(
                        *(F.sum(name).alias(name) for name in ("amount", "total"))
                    ),
                    **metrics,
                )
    return state.rows.select(
        "node", (col("total") / lit(state.metrics["sum"])).alias("score")
    )


def ancestors(parents: DataFrame) -> DataFrame:
    """Return the reflexive transitive closure of the (node, parent) edges as distinct (node, ancestor) rows.

    Every node is its own ancestor. Each iteration doubles the path length covered, and cyclic input still converges.
    """
    edges = parents.select(
        "node", explode(array_compact(array("node", "parent"))).alias("ancestor")
    )
    closure = Snapshot(edges.distinct())
    while True:
        extended = (
            closure.rows.toDF("node", "via")
            .join(closure.rows.toDF("via", "ancestor"), "via")
            .drop("via")
        )
        previous = closure
        closure = Snapshot(closure.rows.union(extended).distinct())
        previous.discard()
        if closure.count == previous.count:
            return closure.rows
