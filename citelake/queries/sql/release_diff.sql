WITH compared AS (
    SELECT source_id, old.file_name AS before_file, new.file_name AS after_file,
        CASE WHEN before_file IS NULL THEN 'added'
             WHEN after_file IS NULL THEN 'removed'
             ELSE 'changed' END AS status,
        concat_ws(',',
            CASE WHEN old.title IS DISTINCT FROM new.title THEN 'title' END,
            CASE WHEN old.abstract_text IS DISTINCT FROM new.abstract_text THEN 'abstract_text' END,
            CASE WHEN old.doi IS DISTINCT FROM new.doi THEN 'doi' END,
            CASE WHEN old.publication_date IS DISTINCT FROM new.publication_date THEN 'publication_date' END,
            CASE WHEN old.languages IS DISTINCT FROM new.languages THEN 'languages' END,
            CASE WHEN old.author_count IS DISTINCT FROM new.author_count THEN 'author_count' END,
            CASE WHEN old.mesh_count IS DISTINCT FROM new.mesh_count THEN 'mesh_count' END
        ) AS fields
    FROM {{baseline_articles}} AS old FULL JOIN {{current_articles}} AS new USING (source_id)
)
SELECT source_id, status, CASE status WHEN 'changed' THEN fields END AS changed_fields, before_file, after_file
FROM compared
WHERE status <> 'changed' OR fields <> ''
