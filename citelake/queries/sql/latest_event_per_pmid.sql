SELECT pmid, operation, file_name, record_index, ingestion_ts, title
FROM change_events
WHERE pmid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY file_name DESC, ingestion_ts DESC, record_index DESC) = 1
