SELECT file_name, record_index, ingestion_ts, content_hash, operation, pmid, title, abstract_text,
    pub_year, pub_month, pub_day, medline_date, doi, languages, author_count, mesh_count
FROM {{staged_events}}
