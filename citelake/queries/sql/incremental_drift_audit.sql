WITH events AS {{valid_events}},
whole AS (SELECT * FROM events QUALIFY turn = max(turn) OVER (PARTITION BY pmid)),
daily AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY floor(ingestion_ts / 86400) DESC, turn DESC) = 1
)
SELECT pmid,
    CASE WHEN whole.operation = 'delete' AND daily.operation = 'upsert' THEN 'resurrected'
         WHEN whole.operation = 'upsert' AND daily.operation = 'delete' THEN 'lost'
         WHEN whole.operation = 'upsert' AND whole.file_name <> daily.file_name THEN 'stale' END AS drift,
    whole.file_name AS full_file, daily.file_name AS daily_file
FROM whole JOIN daily USING (pmid)
WHERE drift IS NOT NULL
