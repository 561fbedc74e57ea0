"""Skew-aware ranking and window functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from citelake.operators.joins import find_hot_keys
from citelake.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def with_lag_lead_cumsum(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    neighbour: Column | None = None,
    addend: Column | None = None,
) -> DataFrame:
    """Compute lag, lead and cumulative sum per non-null ``key``, spreading hot keys across tasks.

    Adds ``previous`` and ``following``, the lag and lead of ``neighbour``, and ``running``, the sum of ``addend``
    up to and including the current row. Rows that tie on ``order_by`` must be exact duplicates, and are
    deduplicated. ``df`` is scanned more than once.
    """
    temp_cols = {
        "_neighbour": struct(lit(0 if neighbour is None else neighbour).alias("value")),
        "_addend": lit(0 if addend is None else addend).cast("bigint"),
    }
    hot_keys = list(find_hot_keys(df, key))
    non_skewed = df.filter(~col(key).isin(hot_keys)).repartition(key).distinct()
    windowed = _window_by_group(non_skewed.withColumns(temp_cols), [key], order_by)
    if hot_keys:
        skewed = df.filter(col(key).isin(hot_keys)).distinct()
        windowed = windowed.unionByName(
            _window_by_slice(skewed.withColumns(temp_cols), key, order_by)
        )
    unwrapped_cols = {name: col(name)["value"] for name in ("previous", "following")}
    return windowed.drop(*temp_cols).withColumns(unwrapped_cols)


def _window_by_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumns(
        {
            "previous": lag("_neighbour").over(window),
            "following": lead("_neighbour").over(window),
            "running": F.sum("_addend").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    )


def _window_by_slice(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by (key, order_by), apply the window per partition, then correct for partition boundaries."""
    partitioned = materialize(
        df.repartitionByRange(key, *order_by).withColumn("_slice", spark_partition_id())
    )
    partition_stats = partitioned.groupBy(key, "_slice").agg(
        min_by("_neighbour", struct(*order_by)).alias("first"),
        max_by("_neighbour", struct(*order_by)).alias("last"),
        F.sum("_addend").alias("total"),
    )
    window = Window.partitionBy(key).orderBy("_slice")
    boundaries = partition_stats.select(
        key,
        "_slice",
        lag("last").over(window).alias("_before"),
        lead("first").over(window).alias("_after"),
        (F.sum("total").over(window) - col("total")).alias("_offset"),
    )
    # Small enough to broadcast: one row per partition, plus one for each hot key that starts mid-partition.
    joined = _window_by_group(partitioned, [key, "_slice"], order_by).join(
        broadcast(boundaries), [key, "_slice"]
    )
    return joined.select(
        *df.columns,
        coalesce("previous", "_before").alias("previous"),
        coalesce("following", "_after").alias("following"),
        (col("running") + col("_offset")).alias("running"),
    )
