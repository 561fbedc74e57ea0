SELECT coalesce(old.publication_year, new.publication_year) AS publication_year,
    count(old.source_id) AS rows_before,
    count(new.source_id) AS rows_after,
    count(*) FILTER (old.source_id IS NULL) AS added,
    count(*) FILTER (new.source_id IS NULL) AS removed,
    count(*) FILTER (old.file_name <> new.file_name) AS replaced,
    added + removed + replaced > 0 AS rewritten
FROM (SELECT * FROM {{baseline_articles}} WHERE in_knowledge) AS old
FULL JOIN {{gold_knowledge_build}} AS new
    ON old.source_id = new.source_id AND old.publication_year IS NOT DISTINCT FROM new.publication_year
GROUP BY 1
