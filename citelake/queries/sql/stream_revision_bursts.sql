WITH gaps AS (
    SELECT *, ingestion_ts - lag(ingestion_ts) OVER (PARTITION BY pmid ORDER BY ingestion_ts) AS gap
    FROM {{valid_events}}
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 172800) OVER (PARTITION BY pmid ORDER BY ingestion_ts) AS burst FROM gaps
)
SELECT pmid, min(ingestion_ts) AS first_ts, max(ingestion_ts) AS last_ts,
    count(*) AS event_count, count(*) FILTER (operation = 'delete') AS deletes
FROM numbered
GROUP BY pmid, burst
HAVING event_count >= 3
