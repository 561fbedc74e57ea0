WITH events AS {{staged_events}},
sizes (model, row_count, pmid_count) AS (
    SELECT 'stage_baseline', count(*), count(DISTINCT pmid) FROM events WHERE feed = 'baseline'
    UNION ALL SELECT 'stage_updates', count(*), count(DISTINCT pmid) FROM events WHERE feed = 'updates'
    UNION ALL SELECT 'change_log', count(*), count(DISTINCT pmid) FROM events
    UNION ALL SELECT 'silver', count(*), count(DISTINCT source_id) FROM {{current_articles}}
    UNION ALL SELECT 'authors', count(*), count(DISTINCT source_id) FROM {{gold_authors_build}}
    UNION ALL SELECT 'mesh', count(*), count(DISTINCT source_id) FROM {{gold_mesh_build}}
    UNION ALL SELECT 'knowledge', count(*), count(DISTINCT source_id) FROM {{gold_knowledge_build}}
)
SELECT model, row_count, pmid_count, (count(*) FILTER (NOT passed))::INT AS failed_checks
FROM sizes JOIN {{quality_check_report}} USING (model)
GROUP BY ALL
