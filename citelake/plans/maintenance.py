"""Jobs that modify a warehouse in place: purging articles, compacting raw tables and refreshing partitions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, lit, struct, when

from citelake.functions.articles import DEFAULT_LANGUAGE, in_knowledge
from citelake.functions.text import list_length
from citelake.operators.changes import (
    FEED_ORDER,
    filter_after_watermark,
    high_water_mark,
    is_delete,
    latest_events,
)
from citelake.operators.current import import_citations
from citelake.operators.marts import author_table, knowledge_table, mesh_table
from citelake.plans.parallel import run_concurrently
from citelake.sources.keyed import ChangeBatch
from citelake.sources.scratch import Snapshot, materialize
from citelake.sources.warehouse import YEAR_COLUMN, Warehouse


def import_mirror(
    warehouse: Warehouse,
    citations_df: DataFrame,
    language: str | None = DEFAULT_LANGUAGE,
) -> None:
    """Overwrite the current and published tables with another mirror's articles."""
    warehouse.current.replace(import_citations(citations_df))
    current_df = warehouse.current.read()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.knowledge.replace(knowledge_table(current_df, language)),
        lambda: warehouse.authors.replace(author_table(current_df), clustered=True),
        lambda: warehouse.mesh.replace(mesh_table(current_df), clustered=True),
    )


def purge_withdrawn(
    warehouse: Warehouse, events_df: DataFrame, language: str | None = DEFAULT_LANGUAGE
) -> DataFrame:
    """Purge articles whose latest event after the watermark is a delete, and return an audit row for each.

    Upserts are not applied, so withdrawals can take effect ahead of the next refresh.
    """
    current_df = warehouse.current.read()
    batch_df = filter_after_watermark(events_df, high_water_mark(current_df)).select(
        "pmid", "operation", *FEED_ORDER
    )
    deletes_df = latest_events(batch_df).filter(is_delete())
    withdrawn_df = deletes_df.select(
        col("pmid").alias("source_id"), col("file_name").alias("deleted_in")
    )
    removed_df = materialize(
        current_df.join(withdrawn_df, "source_id").select(
            "source_id",
            "deleted_in",
            "title",
            list_length("authors").cast("bigint").alias("author_rows"),
            list_length("mesh_terms").cast("bigint").alias("mesh_rows"),
            in_knowledge(language).alias("in_knowledge"),
        )
    )
    purge_articles(warehouse, removed_df.select("source_id"))
    return removed_df


def purge_articles(warehouse: Warehouse, keys_df: DataFrame) -> None:
    """Delete the articles in ``keys_df`` from every data file of the current and published tables.

    The current table is updated last, so a retry after a partial failure still finds the articles to purge.
    Superseded files written by an earlier application still need cleanup; see :meth:`Warehouse.superseded`.
    """
    with ChangeBatch(keys_df.select("source_id"), "source_id") as batch:
        published_tables = warehouse.knowledge, warehouse.authors, warehouse.mesh
        empty_df = batch.rows.limit(0)
        run_concurrently(
            warehouse.spark,
            *(partial(table.apply, batch, empty_df) for table in published_tables),
        )
        warehouse.current.apply(batch, empty_df)


def refresh_knowledge_years(
    warehouse: Warehouse, language: str | None = DEFAULT_LANGUAGE
) -> DataFrame:
    """Sync the knowledge table with the current table, rewriting only the year partitions that differ.

    Returns one row per year with the article counts before and after, and the numbers added, removed and replaced.
    """
    expected_df = knowledge_table(warehouse.current.read(), language)
    rewritten_years = collect_list(when(col("rewritten"), struct(YEAR_COLUMN)))
    summary = Snapshot(
        _diff_by_year(warehouse.knowledge.read(), expected_df), years=rewritten_years
    )
    _rewrite_years(
        warehouse, expected_df, [row[YEAR_COLUMN] for row in summary.metrics["years"]]
    )
    return summary.rows


def _diff_by_year(published_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    version = struct("file_name", "ingestion_ts")
    versions_df = published_df.select(
        YEAR_COLUMN, "source_id", version.alias("before")
    ).unionByName(
        expected_df.select(YEAR_COLUMN, "source_id", version.alias("after")),
        allowMissingColumns=True,
    )
    articles_df = versions_df.groupBy(YEAR_COLUMN, "source_id").agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    before, after = col("before"), col("after")
    year_counts_df = articles_df.groupBy(YEAR_COLUMN).agg(
        count(before).alias("rows_before"),
        count(after).alias("rows_after"),
        count_if(before.isNull()).alias("added"),
        count_if(after.isNull()).alias("removed"),
        count_if(before != after).alias("replaced"),
    )
    return year_counts_df.withColumn(
        "rewritten", col("added") + col("removed") + col("replaced") > 0
    )


def _rewrite_years(
    warehouse: Warehouse, knowledge_df: DataFrame, years: list[int | None]
) -> None:
    if not years:
        return
    partition_filter = col(YEAR_COLUMN).isin(years) | (
        col(YEAR_COLUMN).isNull() & lit(None in years)
    )
    files = [
        file
        for year in years
        for file in warehouse.knowledge.files(publication_year=year)
    ]
    warehouse.knowledge.rewrite(knowledge_df.filter(partition_filter), files)


def read_raw_with_copy_counts(warehouse: Warehouse) -> DataFrame:
    """Read both raw tables with each row's ``feed``, ``load`` and the number of loaded ``copies`` it represents."""
    return warehouse.records.read().fillna({"copies": 1})


def compact_raw(warehouse: Warehouse) -> None:
    """Deduplicate both raw tables in one commit, keeping the most recently loaded copy of each source record.

    Duplicates are detected from the key columns alone, and only loads that contain the affected files are rewritten.
    """
    raw_df = read_raw_with_copy_counts(warehouse)
    key_columns = ("feed", "file_name", "record_index")
    duplicate_files_df = (
        raw_df.groupBy(*key_columns)
        .count()
        .filter("count > 1")
        .select("file_name")
        .distinct()
    )
    affected_loads_df = (
        raw_df.select("file_name", "load")
        .distinct()
        .join(duplicate_files_df, "file_name")
        .select("load")
    )
    load_ids = [row["load"] for row in affected_loads_df.distinct().collect()]
    if not load_ids:
        return
    deduplicated_df = (
        raw_df.filter(col("load").isin(load_ids))
        .groupBy(*key_columns)
        .agg(
            F.max(struct("ingestion_ts", "load", "content_hash", "raw_data")).alias(
                "last"
            ),
            F.sum("copies").alias("copies"),
        )
    )
    files = [
        file for load_id in load_ids for file in warehouse.records.files(load=load_id)
    ]
    warehouse.records.commit(
        deduplicated_df.select(*key_columns, "last.*", "copies").hint(
            "rebalance", "feed", "load"
        ),
        files,
    )
