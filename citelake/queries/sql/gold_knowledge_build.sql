SELECT source_id, record_uuid, title, doi, abstract_text, publication_year, publication_date,
    languages, author_count, mesh_count, file_name, ingestion_ts
FROM {{current_articles}}
WHERE in_knowledge
