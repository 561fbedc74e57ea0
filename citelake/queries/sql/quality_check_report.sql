WITH events AS {{staged_events}},
silver AS {{current_articles}},
authors AS {{gold_authors_build}},
mesh AS {{gold_mesh_build}},
baseline AS (SELECT * FROM events WHERE feed = 'baseline'),
updates AS (SELECT * FROM events WHERE feed = 'updates'),
knowledge AS (SELECT * FROM silver WHERE in_knowledge),
outcomes (model, check_name, column_name, violations) AS (
    SELECT 'change_log', 'accepted_values', 'operation', count(*) FROM events
        WHERE operation NOT IN ('upsert', 'delete')
    UNION ALL SELECT 'stage_baseline', 'not_null', 'pmid', count(*) - count(pmid) FROM baseline
    UNION ALL SELECT 'stage_updates', 'not_null', 'pmid', count(*) - count(pmid) FROM updates
    UNION ALL SELECT 'change_log', 'not_null', 'pmid', count(*) - count(pmid) FROM events
    UNION ALL SELECT 'change_log', 'not_null', 'operation', count(*) - count(operation) FROM events
    UNION ALL SELECT 'silver', 'not_null', 'source_id', count(*) - count(source_id) FROM silver
    UNION ALL SELECT 'silver', 'not_null', 'record_uuid', count(*) - count(record_uuid) FROM silver
    UNION ALL SELECT 'authors', 'not_null', 'source_id', count(*) - count(source_id) FROM authors
    UNION ALL SELECT 'authors', 'not_null', 'record_uuid', count(*) - count(record_uuid) FROM authors
    UNION ALL SELECT 'authors', 'not_null', 'author_rank', count(*) - count(author_rank) FROM authors
    UNION ALL SELECT 'authors', 'not_null', 'author_id', count(*) - count(author_id) FROM authors
    UNION ALL SELECT 'mesh', 'not_null', 'source_id', count(*) - count(source_id) FROM mesh
    UNION ALL SELECT 'mesh', 'not_null', 'record_uuid', count(*) - count(record_uuid) FROM mesh
    UNION ALL SELECT 'mesh', 'not_null', 'mesh_id', count(*) - count(mesh_id) FROM mesh
    UNION ALL SELECT 'knowledge', 'not_null', 'source_id', count(*) - count(source_id) FROM knowledge
    UNION ALL SELECT 'silver', 'unique', 'source_id', count(*) FROM (
        SELECT 1 FROM silver WHERE source_id IS NOT NULL GROUP BY source_id HAVING count(*) > 1)
    UNION ALL SELECT 'silver', 'unique', 'record_uuid', count(*) FROM (
        SELECT 1 FROM silver WHERE record_uuid IS NOT NULL GROUP BY record_uuid HAVING count(*) > 1)
    UNION ALL SELECT 'authors', 'unique', 'source_id,author_rank', count(*) FROM (
        SELECT 1 FROM authors WHERE author_rank IS NOT NULL GROUP BY source_id, author_rank HAVING count(*) > 1)
    UNION ALL SELECT 'mesh', 'unique', 'source_id,mesh_id', count(*) FROM (
        SELECT 1 FROM mesh WHERE mesh_id IS NOT NULL GROUP BY source_id, mesh_id HAVING count(*) > 1)
    UNION ALL SELECT 'knowledge', 'unique', 'source_id', count(*) FROM (
        SELECT 1 FROM knowledge WHERE source_id IS NOT NULL GROUP BY source_id HAVING count(*) > 1)
)
SELECT *, violations = 0 AS passed FROM outcomes
