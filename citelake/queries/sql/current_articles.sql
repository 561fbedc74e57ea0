-- Each PMID's latest event over both feeds, if it is an upsert.
SELECT * FROM {{article_versions}}
QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY file_name DESC, ingestion_ts DESC, record_index DESC) = 1
    AND operation = 'upsert'
