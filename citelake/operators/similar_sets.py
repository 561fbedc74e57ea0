"""Exact set similarity join using Jaccard similarity."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from citelake.operators.joins import Lookup, join_salted, never_broadcast
from citelake.operators.pairs import pairs_in_groups
from citelake.sources.scratch import Snapshot, materialize

# Maximum number of items combined in one signature.
SIGNATURE_ITEMS = 3

# Larger sets would produce too many combinations, so they only combine items within the same hash bucket.
LONG_SET = 32


def similar_sets(sets: DataFrame, threshold: Fraction, min_size: int) -> DataFrame:
    """Find all pairs of (id, items) rows whose sets have a Jaccard similarity of at least ``threshold``.

    Returns (id_a, id_b, shared, similarity) with the smaller ID first. Sets smaller than ``min_size`` are excluded.

    Identical sets are deduplicated before comparison. Prefix filtering then limits candidates to sets that share
    a combination of several of their rarest items, as every similar pair must, so a very frequent item does not
    generate candidates on its own.
    """
    encoded = Snapshot(
        _encode_by_frequency(sets.filter(F.size("items") >= min_size)),
        longest=F.max(F.size("items")),
    )
    duplicate_pairs = pairs_in_groups(encoded.rows, "items", "id")
    exact_matches = duplicate_pairs.select(
        "a", "b", F.size("items").alias("shared"), lit(1.0).alias("similarity")
    )

    distinct_sets = (
        encoded.rows.groupBy("items")
        .count()
        .select(struct("count", "items").alias("set"))
    )
    set_signatures = signatures(
        distinct_sets, threshold, min_size, encoded.metrics["longest"] or 0
    )
    similar_pairs = materialize(
        _verify_candidates(
            pairs_in_groups(set_signatures, "signature", "set"), threshold
        )
    )
    # ``a`` is the set with fewer duplicates. Expand it first so that the salted join handles the skewed side.
    for side in ("a", "b"):
        set_ids = encoded.rows.select(
            col("items").cast("string").alias("key"), col("id").alias(side)
        )
        keyed_pairs = similar_pairs.withColumn(
            "key", col(f"{side}.items").cast("string")
        ).drop(side)
        similar_pairs = join_salted(set_ids, never_broadcast(keyed_pairs), "key").drop(
            "key"
        )
    return exact_matches.unionByName(similar_pairs).select(
        least("a", "b").alias("id_a"),
        greatest("a", "b").alias("id_b"),
        "shared",
        "similarity",
    )


def _encode_by_frequency(sets: DataFrame) -> DataFrame:
    """Encode each set as a sorted array of integer item IDs, assigned in ascending order of item frequency."""
    exploded = sets.select("id", explode("items").alias("item"))
    frequencies = exploded.groupBy("item").count().orderBy("count", "item")
    item_ids = Lookup(
        frequencies.select("item", monotonically_increasing_id().alias("number")),
        "item",
    )
    encoded = item_ids.join(
        exploded if item_ids.is_small else never_broadcast(exploded), skewed=True
    )
    return encoded.groupBy("id").agg(sort_array(collect_list("number")).alias("items"))


def _verify_candidates(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    pairs = candidates.select(
        "a", "b", F.size(array_intersect("a.items", "b.items")).alias("shared")
    )
    overlap = col("shared")
    union_size = F.size("a.items") + F.size("b.items") - overlap
    is_similar = overlap * threshold.denominator >= union_size * threshold.numerator
    return (
        pairs.filter(is_similar & (overlap < union_size))
        .distinct()
        .withColumn("similarity", overlap / union_size)
    )


def signatures(
    sets: DataFrame, threshold: Fraction, min_size: int, longest: int
) -> DataFrame:
    """Return (signature, set) for each combination of ``set.items`` that could be the first shared with a similar set.

    A pair is matched in the size tier of its larger set. Each tier hashes items into buckets, using more buckets
    for larger sets. By the pigeonhole principle, ``width`` of the pair's first ``(width - 1) * num_buckets + 1``
    shared items fall into the same bucket.
    """
    min_overlap = math.ceil(2 * min_size * threshold / (1 + threshold))
    width = min(min_overlap, SIGNATURE_ITEMS)
    items = col("set.items")
    size = F.size("set.items")
    max_distance = 1 - threshold
    tiers = [when(size <= LONG_SET, 1)]
    size_bound = LONG_SET
    while size_bound < longest:
        overlap = math.ceil((size_bound + 1) * threshold)
        tiers.append(
            when(
                size.between(overlap, 2 * size_bound),
                max((overlap - 1) // (2 * max(width - 1, 1)), 1),
            )
        )
        size_bound *= 2

    num_buckets = col("classes")
    max_unmatched = floor(
        size * max_distance.numerator / max_distance.denominator
    ).cast("int")
    prefix = F.slice(items, 1, max_unmatched + (width - 1) * num_buckets + 1)
    set_signatures = (
        sets.withColumn(
            "classes", explode(array_distinct(array_compact(array(*tiers))))
        )
        .withColumn("class", explode(sequence(lit(0), num_buckets - 1)))
        .withColumn(
            "rest",
            F.filter(
                prefix, lambda item: pmod(F.hash(item), num_buckets) == col("class")
            ),
        )
        .select("set", "rest", xxhash64(num_buckets).alias("signature"))
    )
    for _ in range(width):
        set_signatures = set_signatures.select("*", posexplode("rest")).select(
            "set",
            F.slice("rest", col("pos") + 2, F.size("rest")).alias("rest"),
            xxhash64("signature", "col").alias("signature"),
        )
    return set_signatures.drop("rest")
