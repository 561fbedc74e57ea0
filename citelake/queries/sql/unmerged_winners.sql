-- Each PMID's latest event among those above the stored articles' high-water mark.
SELECT * FROM change_events
WHERE pmid IS NOT NULL AND ingestion_ts > (SELECT coalesce(max(ingestion_ts), 0) FROM stored_citations)
QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY file_name DESC, ingestion_ts DESC, record_index DESC) = 1
