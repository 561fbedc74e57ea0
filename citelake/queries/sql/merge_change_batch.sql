WITH winners AS {{unmerged_winners}}
SELECT pmid AS source_id, title, file_name, ingestion_ts,
    CASE WHEN pmid IN (SELECT source_id FROM stored_citations) THEN 'updated' ELSE 'inserted' END AS action
FROM winners
WHERE operation = 'upsert'
UNION ALL
SELECT source_id, title, file_name, ingestion_ts, 'kept'
FROM stored_citations
WHERE source_id NOT IN (SELECT pmid FROM winners WHERE operation IN ('upsert', 'delete'))
