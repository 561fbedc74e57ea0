"""Queries that build, validate and maintain the mirror's models, then read back the results."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from citelake.analytics.lineage import trace_articles
from citelake.functions.dates import SECONDS_PER_DAY, utc_day
from citelake.functions.text import join_non_null, list_length
from citelake.operators import staging
from citelake.operators.changes import drop_null_keys
from citelake.operators.current import import_citations, current_citations
from citelake.operators.marts import author_table, knowledge_table, mesh_table
from citelake.plans import maintenance
from citelake.plans.build import (
    BuildOptions,
    build_warehouse,
    model_overview,
    update_warehouse,
)
from citelake.plans.checks import QualityGateError, check_models, model_status
from citelake.plans.merge import merge_staged_events, refresh_current
from citelake.plans.parallel import run_concurrently
from citelake.queries.inputs import keyed_changes, raw_records, staged_changes
from citelake.sources.dataset import Dataset
from citelake.sources.feed import BASELINE, UPDATES
from citelake.sources.scratch import materialize
from citelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EDITION_LANGUAGES = ("eng", "ger", "")

_LIST_SUMMARY_COLUMNS = ("languages", "author_count", "mesh_count")
_ARTICLE_COLUMNS = ("source_id", "record_uuid", "title", "doi", "abstract_text")
_LINEAGE_COLUMNS = ("file_name", "ingestion_ts")


def stage_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the baseline's upserts as the temp view ``stage_baseline`` and list them."""
    return _register_and_summarise(
        staging.stage_baseline(Dataset(spark, data_dir).raw(BASELINE)), "stage_baseline"
    )


def stage_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the update feed's upserts and deletes as the temp view ``stage_updates`` and list them."""
    return _register_and_summarise(
        staging.stage_updates(Dataset(spark, data_dir).raw(UPDATES)), "stage_updates"
    )


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the events from both feeds as the temp view ``change_log`` and list them."""
    return _register_and_summarise(staged_changes(spark, data_dir), "change_log")


def silver_full_build(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the current table from all events. With ``strict``, an invalid date fails the build."""
    warehouse = Warehouse.temporary(spark)
    refresh_current(
        warehouse, keyed_changes(spark, data_dir), full_refresh=True, strict=strict
    )
    return _current_listing(warehouse)


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the current table once per ingestion day, merging the events newer than the watermark."""
    warehouse = Warehouse.temporary(spark)
    raw = raw_records(spark, data_dir)
    changes = staging.keyed_events(raw)
    ingestion_ts = col("ingestion_ts")
    for day in sorted(
        row[0] for row in raw.select(utc_day(ingestion_ts)).distinct().collect()
    ):
        refresh_current(
            warehouse, changes.filter(ingestion_ts < (day + 1) * SECONDS_PER_DAY)
        )
    return _current_listing(warehouse)


def gold_knowledge_build(
    spark: SparkSession, data_dir: str, language: str | None = "eng"
) -> DataFrame:
    """Publish the current articles that have an abstract in ``language``, partitioned by year."""
    warehouse = Warehouse.temporary(spark)
    warehouse.knowledge.replace(knowledge_table(_current(spark, data_dir), language))
    knowledge = _with_list_summaries(warehouse.knowledge.read())
    return knowledge.select(
        *_ARTICLE_COLUMNS,
        "publication_year",
        "publication_date",
        *_LIST_SUMMARY_COLUMNS,
        *_LINEAGE_COLUMNS,
    )


def gold_authors_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per current article and author position."""
    table = Warehouse.temporary(spark).authors
    table.replace(
        author_table(_current(spark, data_dir, clustered=True)), clustered=True
    )
    return table.read()


def gold_mesh_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per current article and subject heading."""
    table = Warehouse.temporary(spark).mesh
    table.replace(mesh_table(_current(spark, data_dir, clustered=True)), clustered=True)
    return table.read()


def warehouse_first_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven models with non-blocking checks and return each model's row count and failed checks."""
    warehouse = Warehouse.temporary(spark)
    changes = keyed_changes(spark, data_dir)
    build_warehouse(warehouse, changes, BuildOptions(fail_fast=False))
    return model_overview(warehouse, changes)


def trace_articles_by_table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and build a warehouse, then trace each PMID's lineage in SQL from a new session."""
    warehouse = Warehouse.temporary(spark)
    warehouse.append_raw(raw_records(spark, data_dir), "imported")
    update_warehouse(warehouse, BuildOptions(fail_fast=False))
    return trace_articles(spark.newSession(), warehouse.root)


def quality_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations for all twenty data quality checks without publishing any tables."""
    changes = keyed_changes(spark, data_dir)
    current = materialize(current_citations(changes).drop("raw_data"))
    tables = {
        "silver": current,
        "authors": author_table(current),
        "mesh": mesh_table(current),
        "knowledge": knowledge_table(current),
    }
    return check_models(changes, tables)


def quality_gate_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's status after a fail-fast build, with and without the events that have a null PMID."""

    def run_gated_build(build_name: str, changes: DataFrame) -> DataFrame:
        warehouse = Warehouse.temporary(spark)
        try:
            build_warehouse(warehouse, changes, BuildOptions(fail_fast=True))
        except QualityGateError as error:
            log.warning("The %s build stopped: %s", build_name, error)
        return model_status(warehouse.check_report()).select(
            lit(build_name).alias("build"), "*"
        )

    changes = keyed_changes(spark, data_dir)
    raw_status, keyed_status = run_concurrently(
        spark,
        partial(run_gated_build, "raw", changes),
        partial(run_gated_build, "keyed", drop_null_keys(changes)),
    )
    return raw_status.unionByName(keyed_status)


def knowledge_language_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish separate English, German and unfiltered knowledge tables."""
    current = import_citations(Dataset(spark, data_dir).citations())

    def publish_edition(language: str) -> DataFrame:
        warehouse = Warehouse.temporary(spark)
        warehouse.knowledge.replace(knowledge_table(current, language))
        published = warehouse.knowledge.read()
        return published.select(
            lit(language).alias("edition"), "source_id", "publication_year", "title"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(publish_edition, code) for code in EDITION_LANGUAGES)
        ),
    )


def knowledge_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the baseline's knowledge table, then overwrite only the year partitions that the updates change."""
    warehouse = Warehouse.temporary(spark)
    changes = keyed_changes(spark, data_dir)
    baseline = changes.filter(col("feed") == BASELINE)
    run_concurrently(
        spark,
        lambda: warehouse.knowledge.replace(
            knowledge_table(current_citations(baseline))
        ),
        lambda: refresh_current(warehouse, changes),
    )
    return maintenance.refresh_knowledge_years(warehouse)


def merge_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged events into a stored copy of the articles and return each article's merge action."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.current.replace(import_citations(data.citations()))
    actions = merge_staged_events(warehouse, data.change_events())
    merged = warehouse.current.read().select("source_id", "title", *_LINEAGE_COLUMNS)
    return merged.join(actions, "source_id", "left").fillna({"action": "kept"})


def hard_delete_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-delete withdrawn articles from the current table and all published tables, and list the deletions."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    maintenance.import_mirror(warehouse, data.citations())
    return maintenance.purge_withdrawn(warehouse, data.change_events())


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a stored copy of both raw tables and return each deduplicated record with its copy count."""
    warehouse = Warehouse.temporary(spark)
    warehouse.append_raw(raw_records(spark, data_dir), "imported")
    maintenance.compact_raw(warehouse)
    return maintenance.read_raw_with_copy_counts(warehouse).select(
        "feed", *staging.ENVELOPE_COLUMNS, "copies"
    )


def _current(spark: SparkSession, data_dir: str, clustered: bool = False) -> DataFrame:
    return current_citations(keyed_changes(spark, data_dir), clustered=clustered)


def _with_list_summaries(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "languages": join_non_null(col("languages"), ","),
            "author_count": list_length("authors"),
            "mesh_count": list_length("mesh_terms"),
        }
    )


def _current_listing(warehouse: Warehouse) -> DataFrame:
    current = _with_list_summaries(warehouse.current.read())
    return current.select(
        *_ARTICLE_COLUMNS,
        "pub_year",
        "publication_date",
        *_LIST_SUMMARY_COLUMNS,
        *_LINEAGE_COLUMNS,
    )


def _register_and_summarise(events: DataFrame, view_name: str) -> DataFrame:
    """Register ``events`` as a temp view with all columns, and return them with array columns summarised."""
    events.createOrReplaceTempView(view_name)
    return events.select(
        *staging.ENVELOPE_COLUMNS,
        *(
            "operation",
            "pmid",
            "title",
            "abstract_text",
            "pub_year",
            "pub_month",
            "pub_day",
            "medline_date",
            "doi",
        ),
        *staging.list_summaries(),
    )
