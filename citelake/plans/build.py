"""The transformation job: build and validate the current and published tables from the change log."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from citelake.functions.articles import DEFAULT_LANGUAGE
from citelake.operators.changes import is_upsert
from citelake.operators.current import current_citations, latest_versions
from citelake.operators.joins import Lookup
from citelake.operators.marts import author_table, knowledge_table, mesh_table
from citelake.operators.staging import (
    register_staging_views,
    keyed_events,
    staging_view_filters,
    with_fields,
)
from citelake.plans.checks import QualityGate, check_table, check_views
from citelake.plans.ingest import IN_ORDER_LOAD
from citelake.sources.feed import FEED_FOLDERS, UPDATES
from citelake.sources.keyed import ChangeBatch
from citelake.sources.scratch import scratch_scope
from citelake.sources.warehouse import Warehouse

UNPUBLISHED_DEFAULTS = {"in_knowledge": False, "author_rows": 0, "mesh_rows": 0}

CheckResults = list[dict[str, Any]]


@dataclass(frozen=True)
class BuildOptions:
    """Configuration for a build.

    Attributes:
        language: The language of the knowledge table; None or an empty string means all languages.
        fail_fast: Stop at the first model that fails a check, rather than only reporting it.
        strict_dates: Fail on an invalid publication date, rather than storing null.
    """

    language: str | None = DEFAULT_LANGUAGE
    fail_fast: bool = True
    strict_dates: bool = False


@dataclass
class _BuildState:
    """Checkpoint of a completed build, which lets the next one run incrementally.

    ``loads`` lists the merged raw folders, and ``views`` holds the cumulative staging check results for them.
    ``tables`` holds each table's version and check results. ``last_files`` maps each feed to the maximum file name
    among its merged events, and is empty if that was not recorded.
    """

    loads: list[str] = field(default_factory=list)
    language: str | None = None
    views: CheckResults = field(default_factory=list)
    tables: dict[str, tuple[int, CheckResults]] = field(default_factory=dict)
    last_files: dict[str, str] = field(default_factory=dict)


class _BuildRun:
    """A single build run that validates each model in full before writing the next."""

    def __init__(
        self, warehouse: Warehouse, options: BuildOptions, built: _BuildState
    ) -> None:
        self.warehouse = warehouse
        self.options = options
        self.built = built
        self.gate = QualityGate(options.fail_fast)
        build_knowledge = partial(knowledge_table, language=options.language)
        self.published = {
            "authors": author_table,
            "mesh": mesh_table,
            "knowledge": build_knowledge,
        }

    def check_events(self, new_events_df: DataFrame | None) -> None:
        """Run the staging checks on new events and add the results to those of previous builds.

        The checks count rows, so violations are additive. Each feed's maximum file name is collected in the same pass.
        """
        if new_events_df is not None:
            observation = Observation()
            max_file_exprs = (
                F.max(when(col("feed") == feed, col("file_name"))).alias(feed)
                for feed in FEED_FOLDERS
            )
            results = _collect_results(
                check_views(new_events_df.observe(observation, *max_file_exprs))
            )
            previous_max_files = self.built.last_files
            new_max_files = observation.get
            self.built.last_files = {
                feed: max(name, new_max_files[feed] or "")
                for feed, name in previous_max_files.items()
            }
            for result, previous_result in zip(results, self.built.views):
                result["violations"] += previous_result["violations"]
                result["passed"] &= previous_result["passed"]
            self.built.views = results
        self.gate.admit(self.built.views)

    def check_table(self, model: str) -> None:
        """Validate a table, reusing the cached results if its version has not changed."""
        table = self.warehouse.built_tables()[model]
        checked_version, results = self.built.tables.get(model, (None, []))
        if checked_version != table.version():
            results = _collect_results(check_table(model, table.read()))
            self.built.tables[model] = table.version(), results
        self.gate.admit(results)

    def replace_tables(self, changes_df: DataFrame) -> None:
        articles_df = current_citations(
            changes_df, self.options.strict_dates, clustered=True
        )
        self.warehouse.current.replace(articles_df, clustered=True)
        self.check_table("silver")
        current_df = self.warehouse.current.read()
        for model, transform in self.published.items():
            table = self.warehouse.built_tables()[model]
            table.replace(transform(current_df), clustered=not table.partition_by)
            self.check_table(model)

    def merge_tables(self, changes_df: DataFrame) -> None:
        """Merge each PMID's latest change into the current and published tables, validating each in turn.

        The author and MeSH tables inherit the current table's key ranges, so a batch that touches all of its files
        also touches all of theirs.
        """
        batch = ChangeBatch(
            latest_versions(changes_df, self.options.strict_dates), "source_id"
        )
        upserts_df = batch.rows.filter(is_upsert())
        touches_all_files = self.warehouse.current.apply(batch, upserts_df)
        self.check_table("silver")
        for model, transform in self.published.items():
            table = self.warehouse.built_tables()[model]
            table.apply(
                batch,
                transform(upserts_df),
                everywhere=touches_all_files and not table.partition_by,
            )
            self.check_table(model)


@contextmanager
def _build_context(
    warehouse: Warehouse, options: BuildOptions, built: _BuildState
) -> Iterator[_BuildRun]:
    """Yield a build run and save its results as the warehouse's check report, even if a check aborts the build."""
    build = _BuildRun(warehouse, options, built)
    try:
        with scratch_scope():
            yield build
    finally:
        warehouse.journal("checks").append(build.gate.outcomes)


def _collect_results(report_df: DataFrame) -> CheckResults:
    return [row.asDict() for row in report_df.collect()]


def read_stored_changes(
    warehouse: Warehouse, files: list[str] | None = None
) -> DataFrame:
    """Read keyed events from a warehouse's raw tables, optionally restricted to ``files``."""
    return keyed_events(warehouse.records.read(files))


def build_warehouse(
    warehouse: Warehouse, changes_df: DataFrame, options: BuildOptions = BuildOptions()
) -> None:
    """Register the three staging views over ``changes_df``, then rebuild and validate all four tables from it."""
    register_staging_views(with_fields(changes_df))
    _run_full_build(warehouse, changes_df, options)


def _run_full_build(
    warehouse: Warehouse, changes_df: DataFrame, options: BuildOptions
) -> _BuildState:
    warehouse.journal("builds").append(None)
    state = _BuildState(
        language=options.language, last_files=dict.fromkeys(FEED_FOLDERS, "")
    )
    with _build_context(warehouse, options, state) as build:
        build.check_events(changes_df)
        build.replace_tables(changes_df)
    return build.built


def update_warehouse(
    warehouse: Warehouse,
    options: BuildOptions = BuildOptions(),
    full_refresh: bool = False,
) -> None:
    """Incrementally update all tables from the warehouse's raw tables, and validate all models.

    Each load is merged once, and only into the files that contain its PMIDs. A run without new loads writes no data.
    Loads are marked as merged only when a run completes, so an interrupted run is replayed. All tables are rebuilt
    if the language changes or a merged load no longer exists, for example after a new release.
    """
    journal = warehouse.journal("builds")
    files = warehouse.records.files()
    loads = set(map(posixpath.dirname, files))
    last_build = journal.latest()
    if (
        full_refresh
        or not last_build
        or last_build["language"] != options.language
        or not loads.issuperset(last_build["loads"])
    ):
        state = _run_full_build(
            warehouse, read_stored_changes(warehouse, files), options
        )
    else:
        state = _BuildState(**last_build)
        merged_loads = set(last_build["loads"])
        new_files = [
            file for file in files if posixpath.dirname(file) not in merged_loads
        ]
        with _build_context(warehouse, options, state) as build:
            build.check_events(
                read_stored_changes(warehouse, new_files) if new_files else None
            )
            if new_files:
                build.merge_tables(
                    _get_merge_events(
                        warehouse, new_files, last_build.get("last_files", {})
                    )
                )
            else:
                for model in warehouse.built_tables():
                    build.check_table(model)
    state.loads = sorted(loads)
    journal.append(asdict(state))


def _get_merge_events(
    warehouse: Warehouse, new_files: list[str], last_files: dict[str, str]
) -> DataFrame:
    """Return the events needed to determine the latest version of each PMID in the new raw files.

    Updates loaded in cursor order overwrite stored rows, as do files that sort after ``last_files``, the maximum
    names merged so far. Any other file is late-arriving and may be older than the stored rows, so events for its
    PMIDs from all files that sort after it are included too. This prevents it from restoring a stale version.
    """
    events_df = read_stored_changes(warehouse, new_files)
    if all(
        file.startswith(f"feed={UPDATES}/load={IN_ORDER_LOAD}-") for file in new_files
    ):
        return events_df
    late_events_df = (
        events_df.filter(col("file_name") <= max(last_files.values()))
        if last_files
        else events_df
    )
    first_files_df = late_events_df.groupBy("pmid").agg(
        F.min("file_name").alias("first_file")
    )
    late_pmids = Lookup(first_files_df, "pmid", lowest=F.min("first_file"))
    if (min_late_file := late_pmids.metrics["lowest"]) is None:
        return events_df
    feeds = [
        feed
        for feed in FEED_FOLDERS
        if last_files.get(feed, min_late_file) >= min_late_file
    ]
    merged_files = {
        file for feed in feeds for file in warehouse.records.files(feed=feed)
    }.difference(new_files)
    merged_events_df = read_stored_changes(warehouse, sorted(merged_files)).filter(
        col("file_name") >= min_late_file
    )
    return events_df.unionByName(
        late_pmids.join(merged_events_df, "left_semi", skewed=True)
    )


def _read_published_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        model: table.read()
        for model, table in warehouse.built_tables().items()
        if table is not warehouse.current
    }


def article_overview(warehouse: Warehouse) -> DataFrame:
    """Return current articles with their published-table metrics: ``in_knowledge``, ``author_rows``, ``mesh_rows``."""
    tagged_dfs = (
        df.select("source_id", lit(name).alias("table"))
        for name, df in _read_published_tables(warehouse).items()
    )
    counts_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("source_id")
        .agg(
            bool_or(col("table") == "knowledge").alias("in_knowledge"),
            count_if(col("table") == "authors").alias("author_rows"),
            count_if(col("table") == "mesh").alias("mesh_rows"),
        )
    )
    overview_df = warehouse.current.read().join(counts_df, "source_id", "left")
    return overview_df.fillna(UNPUBLISHED_DEFAULTS)


def model_overview(warehouse: Warehouse, changes_df: DataFrame) -> DataFrame:
    """Return each model's row count, distinct PMID count and number of failed checks in the last build."""
    view_names = array(
        *(when(predicate, model) for model, predicate in staging_view_filters().items())
    )
    keys_df = changes_df.select(
        explode(array_compact(view_names)).alias("model"), "pmid"
    )
    for model, df in {
        "silver": warehouse.current.read(),
        **_read_published_tables(warehouse),
    }.items():
        keys_df = keys_df.unionByName(
            df.select(lit(model).alias("model"), col("source_id").alias("pmid"))
        )
    counts_df = keys_df.groupBy("model").agg(
        count("*").alias("row_count"), count_distinct("pmid").alias("pmid_count")
    )
    checks_df = (
        warehouse.check_report()
        .groupBy("model")
        .agg(count_if(~col("passed")).cast("int").alias("failed_checks"))
    )
    return (
        checks_df.join(counts_df, "model", "left")
        .fillna(0)
        .select("model", "row_count", "pmid_count", "failed_checks")
    )
