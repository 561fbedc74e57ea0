SELECT feed, file_name, record_index, ingestion_ts, content_hash, count(*) OVER record AS copies
FROM {{raw_records}}
WINDOW record AS (PARTITION BY feed, file_name, record_index)
QUALIFY row_number() OVER (record ORDER BY ingestion_ts DESC) = 1
