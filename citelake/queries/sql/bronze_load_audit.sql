WITH loaded AS (
    SELECT *, DATE '1970-01-01' + floor(ingestion_ts / 86400)::INT AS loaded_on,
        count(DISTINCT content_hash) OVER (PARTITION BY feed, file_name, record_index) AS hashes
    FROM {{raw_records}}
)
SELECT feed, file_name, count(DISTINCT record_index) AS records, count(*) - records AS surplus_rows,
    max(record_index) + 1 - records AS missing_records,
    count(DISTINCT record_index) FILTER (hashes > 1) AS conflicting_records,
    min(loaded_on) AS first_loaded_on, max(loaded_on) AS last_loaded_on
FROM loaded
GROUP BY feed, file_name
