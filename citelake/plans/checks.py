"""The seven models of a mirror and the twenty data quality checks that they must pass."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from citelake.operators.changes import DELETE, UPSERT
from citelake.operators.quality import AcceptedValues, NotNull, Unique, count_violations
from citelake.operators.staging import staging_view_filters

EVENT_CHECKS = (
    NotNull("pmid"),
    NotNull("operation"),
    AcceptedValues("operation", (UPSERT, DELETE)),
)

# The staging models are views of the change log.
VIEW_CHECKS = {
    "stage_baseline": (NotNull("pmid"),),
    "stage_updates": (NotNull("pmid"),),
    "change_log": EVENT_CHECKS,
}

# "silver" is the current table; the three published tables are derived from it.
TABLE_CHECKS = {
    "silver": (
        NotNull("source_id"),
        NotNull("record_uuid"),
        Unique(("source_id",)),
        Unique(("record_uuid",)),
    ),
    "authors": (
        NotNull("source_id"),
        NotNull("record_uuid"),
        NotNull("author_rank"),
        NotNull("author_id"),
        Unique(("source_id", "author_rank")),
    ),
    "mesh": (
        NotNull("source_id"),
        NotNull("record_uuid"),
        NotNull("mesh_id"),
        Unique(("source_id", "mesh_id")),
    ),
    "knowledge": (NotNull("source_id"), Unique(("source_id",))),
}

# Listed in build order.
MODELS = (*VIEW_CHECKS, *TABLE_CHECKS)


class QualityGateError(RuntimeError):
    """Raised to abort a build when a model fails a data quality check."""

    def __init__(self, result: Mapping[str, Any]) -> None:
        message = "Model {model} failed the check {check_name} on {column_name}: {violations} violations"
        super().__init__(message.format_map(result))
        self.model: str = result["model"]


class QualityGate:
    """Collects a build's check results and, with ``fail_fast``, aborts it at the first failure."""

    def __init__(self, fail_fast: bool = True) -> None:
        self.fail_fast = fail_fast
        self.outcomes: list[dict[str, Any]] = []

    def admit(self, results: list[dict[str, Any]]) -> None:
        """Record check results in build order, raising at the first failed model if ``fail_fast`` is set."""
        for model in MODELS:
            model_results = [result for result in results if result["model"] == model]
            self.outcomes += model_results
            failures = [result for result in model_results if not result["passed"]]
            if failures and self.fail_fast:
                raise QualityGateError(failures[0])


def check_views(changes_df: DataFrame) -> DataFrame:
    """Return the check report for the three staging models, computed in one pass over the change log."""
    return count_violations(changes_df, VIEW_CHECKS, staging_view_filters())


def check_table(model: str, df: DataFrame) -> DataFrame:
    """Return the check report for one of the four tables."""
    return count_violations(df, {model: TABLE_CHECKS[model]})


def check_models(changes_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the combined check report for a change log and ``tables``, which are keyed by model name."""
    report_dfs = (check_table(model, df) for model, df in tables.items())
    return reduce(DataFrame.unionByName, report_dfs, check_views(changes_df))


def model_status(report_df: DataFrame) -> DataFrame:
    """Return each model's total ``violations`` and status: passed, failed, or skipped by an aborted build."""
    models_df = report_df.sparkSession.range(1).select(
        explode(lit(list(MODELS))).alias("model")
    )
    totals_df = report_df.groupBy("model").agg(F.sum("violations").alias("violations"))
    violations = col("violations")
    status = (
        when(violations.isNull(), "skipped")
        .when(violations > 0, "failed")
        .otherwise("passed")
    )
    return models_df.join(totals_df, "model", "left").select(
        "model", status.alias("status"), "violations"
    )
