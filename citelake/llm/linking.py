"""Build near-duplicate clusters from candidate groups without materializing candidate pairs.

Each group is split into blocks, and each pair of blocks forms a *tile* that one task compares as a matrix. A tile
emits one row per linked member, with its link count and the smallest node in its local connected component.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    named_struct,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from citelake.llm.batches import flatten_list_array, lengths_to_offsets, run_start_mask
from citelake.operators.graphs import connected_components
from citelake.operators.joins import Lookup
from citelake.sources.scratch import materialize

BLOCK_ROWS = 1024

_COLUMNS_PER_PRODUCT = 2048

Comparison = Callable[[pa.ChunkedArray, pa.ChunkedArray], np.ndarray]
Sets = tuple[np.ndarray, np.ndarray]


def intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right sets, each given as (items, offsets).

    Multiplies the two incidence matrices, restricted to items that appear in at least two sets. If ``left`` is
    ``right``, the diagonal is not meaningful.
    """
    sides = []
    for items, offsets in (left,) if left is right else (left, right):
        order = np.argsort(items)
        sides.append(
            (
                items[order],
                np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[order],
                len(offsets) - 1,
            )
        )
    items = np.sort(
        np.concatenate(
            [
                items if left is right else items[run_start_mask(items)]
                for items, _, _ in sides
            ]
        )
    )
    shared = items[~run_start_mask(items)]
    shared = shared[run_start_mask(shared)]
    counts = np.zeros((sides[0][2], sides[-1][2]), np.int64)
    for start in range(0, len(shared), _COLUMNS_PER_PRODUCT):
        matrices = [
            _incidence_matrix(*side, shared[start : start + _COLUMNS_PER_PRODUCT])
            for side in sides
        ]
        counts += (matrices[0] @ matrices[-1].T).astype(np.int64)
    return counts


def _incidence_matrix(
    items: np.ndarray, set_ids: np.ndarray, num_sets: int, columns: np.ndarray
) -> np.ndarray:
    item_range = slice(
        np.searchsorted(items, columns[0]), np.searchsorted(items, columns[-1], "right")
    )
    column_indices = np.searchsorted(columns, items[item_range])
    is_match = columns[column_indices] == items[item_range]
    matrix = np.zeros((num_sets, len(columns)), np.float32)
    matrix[set_ids[item_range][is_match], column_indices[is_match]] = 1
    return matrix


def link_groups(
    items_df: DataFrame, are_linked: Comparison, block_fraction: Column
) -> DataFrame:
    """Return (node, n_links, component_id) for each item that matches another item in one of its groups.

    ``items_df`` is a materialized DataFrame with these columns:

    - ``node``: the item id. Duplicate ids are counted once.
    - ``weight``: the number of exact duplicates that the item represents.
    - ``groups``: the item's distinct group ids. A pair is counted only in the first group it shares.
    - ``clique``: null, or a label for items already known to match each other. These are counted without being
      compared, so a large cluster of near duplicates has linear rather than quadratic cost.
    - ``payload``: the data that ``are_linked`` needs to compare two blocks.

    ``block_fraction`` is the fraction of a block that an item occupies. ``n_links`` sums the weights of its matches.
    """
    tiles = _assign_tiles(items_df.withColumn("load", block_fraction)).groupBy(
        "group", "low", "high"
    )
    tile_links_df = tiles.applyInArrow(
        lambda tile: _compare_tile(are_linked, tile),
        "node long, n_links long, root long",
    )
    members_df = (
        items_df.filter(col("clique").isNotNull())
        .select("node", "weight", "clique")
        .distinct()
    )
    cliques_df = members_df.groupBy("clique").agg(
        F.sum("weight").alias("total"), F.min("node").alias("root")
    )
    clique_links_df = Lookup(cliques_df, "clique").join(members_df, skewed=True)
    links_df = materialize(
        tile_links_df.union(
            clique_links_df.select("node", col("total") - col("weight"), "root")
        )
    )

    components_df = connected_components(links_df.selectExpr("node AS a", "root AS b"))
    component_ids = Lookup(
        components_df.groupBy("component").agg(F.min("node").alias("component_id")),
        "component",
    )
    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return link_counts_df.join(
        component_ids.join(components_df, skewed=True).drop("component"), "node"
    )


def _assign_tiles(items_df: DataFrame) -> DataFrame:
    """Explode each item into one row per tile. A tile is keyed by a group and two blocks, ``low`` and ``high``."""
    members_df = items_df.withColumn("group", explode("groups"))
    block_counts_df = members_df.groupBy("group", "clique").agg(
        ceil(F.sum("load")).alias("blocks")
    )
    layouts_df = block_counts_df.groupBy("group").agg(
        collect_list(struct("clique", "blocks")).alias("layout")
    )
    default_layout = array(
        struct(
            lit(None).cast("long").alias("clique"), lit(1).cast("long").alias("blocks")
        )
    )
    with_layout_df = Lookup(
        layouts_df.filter(col("layout") != default_layout), "group"
    ).join(members_df, "left", skewed=True)

    layout = coalesce("layout", default_layout)
    num_blocks = F.filter(
        layout, lambda part: part["clique"].eqNullSafe(col("clique"))
    )[0]["blocks"]
    block_id = named_struct(
        lit("clique"), "clique", lit("number"), pmod(xxhash64("node"), num_blocks)
    )
    block_pairs_df = (
        with_layout_df.select("*", block_id.alias("own"), explode(layout).alias("part"))
        .filter(col("clique").isNull() | ~col("part.clique").eqNullSafe(col("clique")))
        .withColumn("number", explode(sequence(lit(0), col("part.blocks") - 1)))
        .withColumn("other", struct("part.clique", "number"))
    )
    return block_pairs_df.select(
        "group",
        least("own", "other").alias("low"),
        greatest("own", "other").alias("high"),
        (col("own") <= col("other")).alias("is_low"),
        *("node", "weight", "groups", "payload"),
    )


def _compare_tile(are_linked: Comparison, tile: pa.Table) -> pa.Table:
    tile = tile.take(np.unique(tile["node"].to_numpy(), return_index=True)[1])
    is_diagonal = tile["low"][0] == tile["high"][0]
    left = tile.filter(tile["is_low"])
    sides = [left] if is_diagonal else [left, tile.filter(pc.invert(tile["is_low"]))]
    if len(tile) < 2 or not all(map(len, sides)):
        return pa.table(
            dict.fromkeys(("node", "n_links", "root"), np.zeros(0, np.int64))
        )

    payloads = [side["payload"] for side in sides]
    earlier_groups = [
        _groups_before(side["groups"], tile["group"][0].as_py()) for side in sides
    ]
    adjacency = are_linked(payloads[0], payloads[-1])
    if is_diagonal:
        np.fill_diagonal(adjacency, False)
    if adjacency.any():
        adjacency &= intersection_sizes(earlier_groups[0], earlier_groups[-1]) == 0

    nodes = np.concatenate([side["node"].to_numpy() for side in sides])
    src, dst = np.nonzero(adjacency)
    n_links = adjacency @ sides[-1]["weight"].to_numpy()
    if not is_diagonal:
        n_links = np.concatenate((n_links, left["weight"].to_numpy() @ adjacency))
        dst = dst + len(left)
    columns = {
        "node": nodes,
        "n_links": n_links,
        "root": _connected_components(nodes, src, dst),
    }
    return pa.table(columns).filter(n_links > 0)


def _groups_before(groups: pa.ChunkedArray, group: int) -> Sets:
    ids, offsets = flatten_list_array(groups)
    return ids[ids < group], lengths_to_offsets(ids < group)[offsets]


def _connected_components(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest id in its component, using union-find with path compression."""
    root = np.arange(len(nodes))
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, root, nodes)
    return min_node_ids[root]


class ExactDuplicates:
    """Groups exact duplicates in a materialized (node, digest, ...) table so only one node per digest is compared.

    Rows with a null digest are never duplicates. Rows with the same node count once, keeping the smallest digest.
    """

    def __init__(self, digests_df: DataFrame) -> None:
        record = struct("digest", *digests_df.drop("node", "digest").columns)
        deduplicated_df = (
            digests_df.filter(col("node").isNotNull())
            .groupBy("node")
            .agg(F.min(record).alias("rest"))
        )
        self._nodes = materialize(deduplicated_df.select("node", "rest.*"))
        non_null_df = self._nodes.filter(col("digest").isNotNull()).select(
            "node", "digest"
        )
        digest_groups_df = non_null_df.groupBy("digest").agg(
            F.min("node").alias("first"), count("*").alias("weight")
        )
        duplicates_df = Lookup(digest_groups_df.filter("weight > 1"), "digest").join(
            non_null_df, skewed=True
        )
        self._copies = Lookup(duplicates_df.drop("digest"), "node")

    def representatives(self, df: DataFrame) -> DataFrame:
        """Keep the rows with the smallest ``node`` in each duplicate group, adding the group size as ``weight``."""
        return self._with_first(df).filter("node = first").drop("first")

    def expand(self, linked_df: DataFrame) -> DataFrame:
        """Return every node, with ``n_links`` and ``component_id`` derived from its representative's results."""
        results = Lookup(linked_df.withColumnRenamed("node", "first"), "first")
        return results.join(self._with_first(self._nodes), "left", skewed=True).select(
            *self._nodes.drop("digest").columns,
            (zeroifnull("n_links") + col("weight") - 1).alias("n_links"),
            coalesce("component_id", "first").alias("component_id"),
        )

    def _with_first(self, df: DataFrame) -> DataFrame:
        defaults = {
            "first": coalesce("first", "node"),
            "weight": coalesce("weight", lit(1)),
        }
        return self._copies.join(df, "left").withColumns(defaults)
