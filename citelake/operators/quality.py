"""Declarative data quality checks. Violations can be listed per check or counted for several checks at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)


@dataclass(frozen=True)
class NotNull:
    """Check that ``column`` contains no nulls."""

    column: str
    name: ClassVar[str] = "not_null"

    def broken(self) -> Column:
        """Return a predicate that is true for rows that violate the check."""
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Check that every non-null value of ``column`` is one of ``values``."""

    column: str
    values: tuple[str, ...]
    name: ClassVar[str] = "accepted_values"

    def broken(self) -> Column:
        """Return a predicate that is true for rows that violate the check."""
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Unique:
    """Check that ``columns`` form a unique key. Rows with a null in any key column are ignored."""

    columns: tuple[str, ...]
    name: ClassVar[str] = "unique"

    @property
    def column(self) -> str:
        """The comma-separated column names shown in reports."""
        return ",".join(self.columns)

    def repeated_values(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return the duplicate keys with their ``occurrences`` count and any ``extra_aggs``."""
        key_counts = df.groupBy(*self.columns).agg(
            F.count("*").alias("occurrences"), *extra_aggs
        )
        return key_counts.filter(col("occurrences") > 1).dropna(subset=self.columns)


RowCheck = NotNull | AcceptedValues
Check = RowCheck | Unique


def violating_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each invalid row once per failed check, labelled with that check's ``check_name``."""
    failed_checks = array(
        *(when(check.broken(), f"{check.column}_{check.name}") for check in checks)
    )
    invalid_rows = df.filter(
        reduce(Column.__or__, (check.broken() for check in checks))
    )
    return invalid_rows.select(
        explode(array_compact(failed_checks)).alias("check_name"), *df.columns
    )


def count_violations(
    df: DataFrame,
    checks: Mapping[str, Sequence[Check]],
    filters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return a report with one row per model and check in ``checks``, matching ``schemas.CHECK_REPORT``.

    Each model is ``df``, restricted by its entry in ``filters`` if it has one. A uniqueness check shuffles only its
    key columns and counts duplicate keys rather than rows. Row-level checks are computed in the same aggregation
    as the first uniqueness check.
    """
    row_checks, unique_checks = {}, []
    for model, model_checks in checks.items():
        model_filter = (filters or {}).get(model, lit(True))
        for check in model_checks:
            if isinstance(check, Unique):
                unique_checks.append((model, check, model_filter))
            else:
                row_checks[f"_broken_{len(row_checks)}"] = (
                    model,
                    check,
                    count_if(model_filter & check.broken()),
                )

    reports = (
        []
        if unique_checks
        else [
            _build_report(
                df, [_check_result_struct(*args) for args in row_checks.values()]
            )
        ]
    )
    for model, unique_check, model_filter in unique_checks:
        pending_checks = {} if reports else row_checks
        is_checked = reduce(
            Column.__and__,
            (col(name).isNotNull() for name in unique_check.columns),
            model_filter,
        )
        key_counts = df.groupBy(*unique_check.columns).agg(
            count_if(is_checked).alias("_occurrences"),
            *(count.alias(name) for name, (*_, count) in pending_checks.items()),
        )
        results = [
            _check_result_struct(check_model, check, zeroifnull(F.sum(name)))
            for name, (check_model, check, _) in pending_checks.items()
        ]
        reports.append(
            _build_report(
                key_counts,
                [
                    *results,
                    _check_result_struct(
                        model, unique_check, count_if(col("_occurrences") > 1)
                    ),
                ],
            )
        )
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", col("violations") == 0
    )


def _check_result_struct(model: str, check: Check, violations: Column) -> Column:
    return struct(
        lit(model).alias("model"),
        lit(check.name).alias("check_name"),
        lit(check.column).alias("column_name"),
        violations.alias("violations"),
    )


def _build_report(df: DataFrame, results: list[Column]) -> DataFrame:
    return df.agg(array(*results).alias("outcomes")).select(inline("outcomes"))
