SELECT source_id, record_uuid, title, doi, abstract_text, pub_year, publication_date,
    languages, author_count, mesh_count, file_name, ingestion_ts
FROM {{current_articles}}
