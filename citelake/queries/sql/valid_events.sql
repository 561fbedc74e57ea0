-- The distinct staged events with a PMID and a known operation, numbered per PMID in feed order.
SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY file_name, ingestion_ts, record_index) AS turn
FROM (SELECT DISTINCT * FROM change_events WHERE pmid IS NOT NULL AND operation IN ('upsert', 'delete'))
