WITH events AS (SELECT pmid, operation, file_name, record_index, ingestion_ts FROM change_events)
SELECT 'pmid_not_null' AS check_name, * FROM events WHERE pmid IS NULL
UNION ALL SELECT 'operation_not_null', * FROM events WHERE operation IS NULL
UNION ALL SELECT 'operation_accepted_values', * FROM events WHERE operation NOT IN ('upsert', 'delete')
