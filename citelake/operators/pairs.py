"""Co-occurrence pair generation that distributes the quadratic cost of long lists across tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from citelake.operators.joins import join_lookup, join_salted, never_broadcast
from citelake.operators.ranking import top_per_group
from citelake.sources.scratch import Snapshot, materialize

Measures = Mapping[str, Callable[[str], Column]]

# Lists up to this length are exploded into pairs without a shuffle, as the number of pairs per member is bounded.
SHORT_LIST = 64

# Larger groups are split into tiles of about this many members. Each pair of tiles is one unit of work.
TILE = 256


class Baskets:
    """Co-occurrence counts over lists of distinct members, such as the authors of each article.

    ``lists`` has a unique ``source_id``, a ``members`` array, and one column per entry in ``measures``, which maps
    the column name to the function that aggregates it over a pair's lists (``F.sum``, ``F.min`` or ``F.max``).
    """

    def __init__(self, lists: DataFrame, measures: Measures | None = None) -> None:
        self._measures = {"shared": F.sum, **(measures or {})}
        sorted_lists = lists.withColumns(
            {"members": sort_array("members"), "shared": lit(1).cast("bigint")}
        )
        size = array_size("members")
        snapshot = Snapshot(
            sorted_lists, longest=F.max(size), filled=count_if(size > 0)
        )
        self._lists = snapshot.rows
        self._has_long_lists = (snapshot.metrics["longest"] or 0) > SHORT_LIST
        self.non_empty: int = snapshot.metrics["filled"]

    def pairs(self, min_shared: int = 1) -> DataFrame:
        """Return every pair ``a`` < ``b`` that co-occurs in at least ``min_shared`` lists, with its count and measures.

        The result is exact for lists of any length.
        """
        is_short = array_size("members") <= SHORT_LIST
        candidates = pairs_in_lists(
            self._lists.filter(is_short).drop("source_id"), "members"
        )
        if self._has_long_lists:
            candidates = self._with_long_lists(
                candidates, self._lists.filter(~is_short), min_shared
            )
        return self._combine(candidates, "a", "b").filter(col("shared") >= min_shared)

    def with_member_counts(self, pairs: DataFrame) -> DataFrame:
        """Add ``lists_a`` and ``lists_b``, the number of lists that contain each member of the pair."""
        counts = (
            self._lists.select(explode("members").alias("member"))
            .groupBy("member")
            .count()
        )
        for side in ("a", "b"):
            pairs = join_lookup(pairs, counts.toDF(side, f"lists_{side}"), side)
        return pairs

    def _combine(self, df: DataFrame, *key: str, **extra_aggs: Column) -> DataFrame:
        aggregates = {
            name: agg_func(name) for name, agg_func in self._measures.items()
        } | extra_aggs
        return df.groupBy(*key).agg(
            *(column.alias(name) for name, column in aggregates.items())
        )

    def _with_long_lists(
        self, candidates: DataFrame, long_lists: DataFrame, min_shared: int
    ) -> DataFrame:
        """Add co-occurrences from long lists, using prefix filtering to prune pairs that cannot reach the threshold.

        Identical lists are merged first, then each member's ``min_shared - 1`` longest lists are pruned. Two
        members with ``min_shared`` lists in common both retain the shortest one, so they remain a candidate pair.
        Co-occurrences in the pruned lists are then recovered for the candidate pairs only.
        """
        merged = materialize(
            self._combine(long_lists, "members", source_id=F.min("source_id"))
        )
        measures = merged.drop("members")
        memberships = merged.select(
            "source_id",
            "shared",
            F.size("members").alias("size"),
            explode("members").alias("member"),
        )
        longest_first = [desc("size"), "source_id"]
        pruned = top_per_group(
            memberships.filter("shared = 1"), ["member"], longest_first, min_shared - 1
        )
        pruned, memberships = pruned.select("source_id", "member"), memberships.select(
            "source_id", "member"
        )

        retained = memberships.join(pruned, ["source_id", "member"], "left_anti")
        long_list_pairs = join_lookup(
            pairs_in_groups(retained, "source_id", "member"), measures, "source_id"
        )
        candidates = candidates.unionByName(long_list_pairs.drop("source_id"))
        if min_shared == 1:
            return candidates

        candidates = materialize(self._combine(candidates, "a", "b"))
        matches_a, matches_b = (
            join_salted(
                candidates.select("a", "b"),
                pruned.withColumnRenamed("member", side),
                side,
            ).join(
                memberships.withColumnRenamed("member", other_side),
                ["source_id", other_side],
                "left_semi",
            )
            for side, other_side in (("a", "b"), ("b", "a"))
        )
        recovered = join_lookup(
            matches_a.unionByName(matches_b).distinct(), measures, "source_id"
        )
        return candidates.unionByName(recovered.drop("source_id"))


def pairs_in_lists(lists: DataFrame, array_col: str) -> DataFrame:
    """Explode a short, sorted array column into one row per pair of elements ``a`` < ``b``."""
    exploded = lists.select("*", posexplode(array_col).alias("_index", "a"))
    suffix = F.slice(array_col, col("_index") + 2, F.size(array_col))
    return exploded.withColumn("b", explode(suffix)).drop(array_col, "_index")


def pairs_in_groups(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Return (``group_col``, ``a``, ``b``) for every pair of distinct members ``a`` < ``b`` within a group.

    Intended for results that need all such pairs. Members are hashed into tiles and the tile pairs are distributed
    across the cluster, so a large group is never collected in a single task.
    """
    group_sizes = df.groupBy(group_col).count().filter("count > 1")
    tile_counts = group_sizes.select(
        group_col, ceil(col("count") / TILE).alias("tiles")
    )
    tiled = (
        join_lookup(df, never_broadcast(tile_counts), group_col)
        .groupBy(group_col, "tiles", pmod(xxhash64(member_col), "tiles").alias("tile"))
        .agg(sort_array(collect_list(member_col)).alias("members"))
    )
    tiles = Snapshot(tiled, most=F.max("tiles"))
    intra_tile_pairs = pairs_in_lists(
        tiles.rows.select(group_col, "members"), "members"
    )
    if (tiles.metrics["most"] or 1) == 1:
        return intra_tile_pairs
    return intra_tile_pairs.unionByName(
        _pairs_across_tiles(tiles.rows.filter("tiles > 1"), group_col)
    )


def _pairs_across_tiles(tiles: DataFrame, group_col: str) -> DataFrame:
    lower_tile_ids = explode(sequence(lit(0), col("tile") - 1)).alias("other")
    upper = tiles.filter("tile > 0").select(
        group_col, "tile", "members", lower_tile_ids
    )
    lower = tiles.select(
        group_col, col("tile").alias("other"), col("members").alias("others")
    )
    # Tile pairs are small but expensive to expand, so fix the partition count rather than derive it from data size.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_pairs = join_lookup(
        upper, never_broadcast(lower), group_col, "other"
    ).repartition(num_partitions, group_col, "tile", "other")
    member_pairs = tile_pairs.withColumn("x", explode("members")).withColumn(
        "y", explode("others")
    )
    return member_pairs.select(
        group_col, least("x", "y").alias("a"), greatest("x", "y").alias("b")
    )
