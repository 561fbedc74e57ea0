WITH uses AS (
    SELECT source_id, len(headings) AS size, unnest(headings) AS ui FROM {{stored_articles}} WHERE size >= 3
)
SELECT a.source_id AS id_a, b.source_id AS id_b, count(*)::INT AS shared_headings,
    shared_headings / (a.size + b.size - shared_headings) AS similarity
FROM uses AS a JOIN uses AS b ON a.ui = b.ui AND a.source_id < b.source_id
GROUP BY id_a, id_b, a.size, b.size
HAVING 5 * shared_headings >= 3 * (a.size + b.size - shared_headings)
