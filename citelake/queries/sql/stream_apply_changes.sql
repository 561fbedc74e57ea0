SELECT pmid, title, file_name, record_index, ingestion_ts
FROM {{valid_events}}
QUALIFY turn = max(turn) OVER (PARTITION BY pmid) AND operation = 'upsert'
