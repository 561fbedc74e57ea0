"""Hot key detection and skew-aware joins."""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from citelake.sources.scratch import Snapshot

# Maximum estimated in-memory size at which a materialized lookup table is broadcast.
MAX_BROADCAST_BYTES = 24 << 20

# A key is hot if it has more rows than an average shuffle partition, and at least this many.
MIN_HOT_ROWS = 50_000

# Bounds the sketch size. Keys with less than 1 / MAX_HOT_KEYS of the rows may go undetected.
MAX_HOT_KEYS = 4096

# Number of sketches merged per task.
FAN_IN = 1000


def sketch_frequent_keys(
    rows: DataFrame, key: str, most: int, counters: int
) -> DataFrame:
    """Estimate the most frequent non-null keys.

    Returns one row with ``frequent``, the (item, count) of up to ``most`` keys, and ``total``, the number of rows
    with a non-null key. With sketches of ``counters`` entries, the error of a count is at most 7 / ``counters`` of
    the total. Sketches are combined in a two-level tree aggregation so that no single task receives them all.
    """
    sketch = call_function("approx_top_k", col(key), lit(counters), lit(counters))
    # A null item is the sentinel for the total row count.
    null_item = lit(None).cast(rows.schema[key].dataType)
    with_total = array_append(
        sketch, struct(null_item.alias("item"), F.count("*").alias("count"))
    )
    keys = rows.filter(col(key).isNotNull()).select(
        key, floor(spark_partition_id() / FAN_IN).alias("_branch")
    )
    partials = (
        keys.groupBy("_branch").agg(with_total.alias("counts")).select(inline("counts"))
    )
    top_k = (
        partials.groupBy("item")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "item")
        .limit(most + 1)
    )
    return top_k.agg(
        collect_list(when(col("item").isNotNull(), struct("item", "count"))).alias(
            "frequent"
        ),
        coalesce(F.sum(when(col("item").isNull(), col("count"))), lit(0)).alias(
            "total"
        ),
    )


def find_hot_keys(rows: DataFrame, key: str) -> dict[Any, int]:
    """Map each hot value of ``key`` to the number of salt buckets its rows should be spread over.

    Scans only the key column into a frequent-items sketch and shuffles nothing else.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_keys = min(num_partitions, MAX_HOT_KEYS)
    frequent, total = sketch_frequent_keys(rows, key, max_keys, 16 * max_keys).first()
    threshold = max(total / num_partitions, MIN_HOT_ROWS)
    return {
        value: math.ceil(4 * count / threshold)
        for value, count in frequent
        if count >= threshold
    }


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per ``key``, salting hot keys to mitigate skew.

    Each row of a hot key is salted with a hash of its columns, and the key's lookup rows are replicated for every
    salt. Detecting hot keys requires an extra scan of ``rows``, which should therefore be cheap to read.
    """
    hot_keys = find_hot_keys(rows, key)
    if not hot_keys:
        return join_lookup(rows, lookup, key, how=how)
    salt_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    num_salts = when(col(key).isin(list(hot_keys)), salt_counts[col(key)]).otherwise(1)
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), num_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``join_salted``, but skip the extra scan and let adaptive query execution (AQE) handle skew.

    AQE broadcasts the lookup if it turns out to be small, and otherwise splits skewed partitions across tasks.
    It can only split a partition if both sides come directly from a shuffle and no downstream operator relies on
    the join's partitioning, which is not the case when the lookup or the result is aggregated by the join key.
    Adding the key's hash to the join key gives the join its own partitioning.
    """
    key_hash = xxhash64(*key)
    joined = rows.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), [*key, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``rows``, so that neither side is broadcast.

    Spark estimates the size of each side from its compressed source files. This badly underestimates arrays and
    exploded rows, where a few megabytes on disk can expand to gigabytes in memory.
    """
    return rows.hint("merge")


class Lookup(Snapshot):
    """A materialized lookup table with few rows per ``key``, whose in-memory size is estimated on write."""

    def __init__(self, rows: DataFrame, key: str, **metrics: Column) -> None:
        super().__init__(
            rows,
            bytes=F.sum(_estimate_row_bytes(struct(*rows.columns), rows.schema)),
            **metrics,
        )
        self.key = key
        self.is_small = (self.metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES

    def join(
        self, rows: DataFrame, how: str = "inner", skewed: bool = False
    ) -> DataFrame:
        """Join ``rows`` to this table: a broadcast join if it is small, else a shuffle join, salted if ``skewed``."""
        if self.is_small:
            return rows.join(broadcast(self.rows), self.key, how)
        return (
            join_salted(rows, self.rows, self.key, how)
            if skewed
            else rows.join(self.rows, self.key, how)
        )

    def without(self, rows: DataFrame) -> DataFrame:
        """Anti-join ``rows`` against this table using null-safe key equality, leaving their columns unchanged."""
        keys = self.rows.select(self.key)
        join_condition = rows[self.key].eqNullSafe(keys[self.key])
        return rows.join(
            broadcast(keys) if self.is_small else keys, join_condition, "left_anti"
        )


def _estimate_row_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_row_bytes(value[field.name], field.dataType) for field in kind),
            lit(8),
        )
    if isinstance(kind, ArrayType):
        element_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_row_bytes(x, kind.elementType),
        )
        return 24 + zeroifnull(element_bytes)
    if isinstance(kind, (StringType, BinaryType)):
        return 16 + zeroifnull(octet_length(value).cast("long"))
    return lit(8)
