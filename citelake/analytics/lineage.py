"""Article lineage, queried in SQL using the names registered by ``Warehouse.register``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelake.sources.warehouse import Warehouse

ARTICLE_LINEAGE_SQL = """
WITH sightings AS (
    SELECT pmid, 'baseline' AS place FROM stage_baseline
    UNION ALL SELECT pmid, 'updates' FROM stage_updates
    UNION ALL SELECT source_id, 'authors' FROM authors
    UNION ALL SELECT source_id, 'mesh' FROM mesh
    UNION ALL SELECT source_id, 'knowledge' FROM knowledge
),
counts AS (
    SELECT
        pmid,
        count_if(place = 'baseline') AS baseline_events,
        count_if(place = 'updates') AS update_events,
        count_if(place = 'authors') AS author_rows,
        count_if(place = 'mesh') AS mesh_rows,
        bool_or(place = 'knowledge') AS published
    FROM sightings
    GROUP BY pmid
),
latest AS (
    SELECT pmid, max(struct(file_name, ingestion_ts, record_index)) AS event FROM change_log GROUP BY pmid
),
records AS (
    SELECT file_name, record_index, count(*) AS raw_copies
    FROM (TABLE bronze_baseline UNION ALL TABLE bronze_updates)
    GROUP BY file_name, record_index
)
SELECT
    pmid, baseline_events, update_events, records.file_name AS last_file, record_index AS last_index, raw_copies,
    record_uuid, author_rows, mesh_rows,
    CASE
        WHEN source_id IS NULL THEN 'deleted'
        WHEN published THEN 'published'
        WHEN has_abstract THEN 'language_filtered'
        ELSE 'no_abstract'
    END AS outcome
FROM latest
JOIN counts USING (pmid)
LEFT JOIN (SELECT source_id, record_uuid, abstract_text IS NOT NULL AS has_abstract FROM silver) ON source_id = pmid
JOIN records ON records.file_name = event.file_name AND record_index = event.record_index
"""


def trace_articles(spark: SparkSession, root: str) -> DataFrame:
    """Return event counts, latest record and outcome for every PMID ever loaded into the warehouse at ``root``."""
    Warehouse(spark, root).register()
    return spark.sql(ARTICLE_LINEAGE_SQL)
