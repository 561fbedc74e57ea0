SELECT source_id, doi_key, count(*) OVER (PARTITION BY doi_key) AS group_size,
    first_value(source_id) OVER latest_first AS preferred_id,
    title IS NOT DISTINCT FROM first_value(title) OVER latest_first AS same_title
FROM (SELECT *, lower(trim(doi, ' ')) AS doi_key FROM stored_citations)
WHERE doi_key <> ''
WINDOW latest_first AS (PARTITION BY doi_key ORDER BY file_name DESC, ingestion_ts DESC, source_id DESC)
QUALIFY group_size > 1
