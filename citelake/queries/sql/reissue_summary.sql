WITH events AS (
    SELECT DISTINCT feed, pmid, operation, content_hash, file_name, ingestion_ts, record_index
    FROM {{staged_events}}
    WHERE pmid IS NOT NULL
),
compared AS (
    SELECT *, lag(operation) OVER history AS previous, lag(content_hash) OVER history AS previous_hash
    FROM events
    WINDOW history AS (PARTITION BY pmid ORDER BY file_name, ingestion_ts, record_index)
)
SELECT file_name,
    count(*) FILTER (previous IS NULL) AS first_seen,
    count(*) FILTER (previous = 'delete') AS reinstated,
    count(*) FILTER (previous = 'upsert' AND previous_hash = content_hash) AS identical,
    count(*) FILTER (previous = 'upsert' AND previous_hash <> content_hash) AS revised
FROM compared
WHERE feed = 'updates' AND operation = 'upsert'
GROUP BY file_name
