SELECT pmid,
    CASE WHEN operation = 'upsert' AND article.file_name IS NULL THEN 'missing'
         WHEN operation = 'upsert' AND event.file_name > article.file_name THEN 'stale'
         WHEN operation = 'delete' AND event.file_name >= article.file_name THEN 'undeleted' END AS gap,
    event.file_name AS event_file, article.file_name AS stored_file, mark
FROM (
    SELECT *, (SELECT coalesce(max(ingestion_ts), 0) FROM stored_citations) AS mark
    FROM {{valid_events}}
    QUALIFY turn = max(turn) OVER (PARTITION BY pmid)
) AS event
LEFT JOIN stored_citations AS article ON pmid = source_id
WHERE event.ingestion_ts <= mark AND gap IS NOT NULL
