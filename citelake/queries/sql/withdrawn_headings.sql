WITH mentions AS (
    SELECT unnest(headings) AS descriptor_ui, source_id, publication_year FROM {{stored_articles}}
    UNION ALL BY NAME
    SELECT parent_ui AS descriptor_ui, subject_tree.descriptor_ui AS child FROM subject_tree
)
SELECT descriptor_ui, count(source_id) AS articles, max(publication_year) AS last_year,
    count(DISTINCT child) AS orphans
FROM mentions
WHERE descriptor_ui IS NOT NULL AND descriptor_ui NOT IN (SELECT descriptor_ui FROM subject_tree)
GROUP BY descriptor_ui
