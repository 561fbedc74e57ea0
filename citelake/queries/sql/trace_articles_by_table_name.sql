WITH events AS {{staged_events}}, raw AS {{raw_records}}, silver AS {{silver_full_build}},
authors AS {{gold_authors_build}}, mesh AS {{gold_mesh_build}}, knowledge AS {{gold_knowledge_build}},
latest AS (
    SELECT
        pmid, file_name AS last_file, record_index AS last_index,
        count(*) FILTER (feed = 'baseline') OVER (PARTITION BY pmid) AS baseline_events,
        count(*) FILTER (feed = 'updates') OVER (PARTITION BY pmid) AS update_events
    FROM events
    WHERE pmid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY file_name DESC, ingestion_ts DESC, record_index DESC) = 1
)
SELECT
    pmid, baseline_events, update_events, last_file, last_index,
    (SELECT count(*) FROM raw WHERE raw.file_name = last_file AND raw.record_index = last_index) AS raw_copies,
    record_uuid,
    (SELECT count(*) FROM authors WHERE authors.source_id = pmid) AS author_rows,
    (SELECT count(*) FROM mesh WHERE mesh.source_id = pmid) AS mesh_rows,
    CASE
        WHEN source_id IS NULL THEN 'deleted'
        WHEN pmid IN (SELECT source_id FROM knowledge) THEN 'published'
        WHEN abstract_text IS NULL THEN 'no_abstract'
        ELSE 'language_filtered'
    END AS outcome
FROM latest LEFT JOIN silver ON source_id = pmid
