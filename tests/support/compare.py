"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame

# Ingestion timestamps exceed this and must match exactly; computed ratios need only match to ten significant digits.
_EXACT_COMPARISON_THRESHOLD = 1e8


def _normalize_value(value: Any) -> Any:
    return (
        float(f"{value:.10g}")
        if isinstance(value, float) and abs(value) < _EXACT_COMPARISON_THRESHOLD
        else value
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence | dict]
) -> None:
    """Assert that ``actual`` and ``expected`` contain the same rows, ignoring order.

    Expected rows are tuples in column order, or dicts containing at least the columns of ``actual``.
    """
    if not isinstance(expected, DataFrame):
        expected = [
            [row[name] for name in actual.columns] if isinstance(row, dict) else row
            for row in expected
        ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def column(df: DataFrame, name: str) -> list:
    return sorted(row[0] for row in df.select(name).collect())
