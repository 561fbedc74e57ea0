WITH RECURSIVE covers (descriptor_ui, covered) AS (
    SELECT DISTINCT descriptor_ui, descriptor_ui FROM subject_tree
    UNION
    SELECT covers.descriptor_ui, child.descriptor_ui FROM covers JOIN subject_tree AS child ON parent_ui = covered
)
SELECT descriptor_ui, count(DISTINCT covered) - 1 AS narrower,
    count(source_id) FILTER (covered = descriptor_ui) AS direct_articles,
    count(DISTINCT source_id) AS total_articles
FROM covers LEFT JOIN (SELECT source_id, unnest(headings) AS covered FROM {{stored_articles}}) USING (covered)
GROUP BY descriptor_ui
