"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import rint

FIXED_POINT_SCALE = 1_000_000


def to_fixed_point(value: Column) -> Column:
    """Convert ``value`` to integer millionths. Unlike sums of doubles, fixed-point sums are independent of row order."""
    return rint(value * FIXED_POINT_SCALE).cast("bigint")
