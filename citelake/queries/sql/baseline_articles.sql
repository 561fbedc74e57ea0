-- Each PMID's latest citation in the baseline alone.
SELECT * FROM {{article_versions}}
WHERE feed = 'baseline'
QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY file_name DESC, ingestion_ts DESC, record_index DESC) = 1
