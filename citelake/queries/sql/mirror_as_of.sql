WITH events AS {{valid_events}},
seen AS (
    SELECT * FROM events WHERE ingestion_ts <= epoch(TIMESTAMP '2025-05-15')
    QUALIFY turn = max(turn) OVER (PARTITION BY pmid)
),
latest AS (SELECT * FROM events QUALIFY turn = max(turn) OVER (PARTITION BY pmid))
SELECT pmid, seen.title, seen.file_name, seen.ingestion_ts,
    CASE WHEN seen.turn = latest.turn THEN 'same'
         WHEN latest.operation = 'delete' THEN 'deleted'
         ELSE 'revised' END AS since
FROM seen JOIN latest USING (pmid)
WHERE seen.operation = 'upsert'
