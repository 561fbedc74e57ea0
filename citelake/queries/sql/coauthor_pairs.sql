WITH credits AS (
    SELECT source_id, publication_date, len(name_keys) AS k, unnest(name_keys) AS name_key FROM {{stored_articles}}
)
SELECT a.name_key AS key_a, b.name_key AS key_b, count(*) AS articles,
    sum(1 / (a.k - 1)) AS weight, max(a.publication_date) AS last_date
FROM credits AS a JOIN credits AS b ON a.source_id = b.source_id AND a.name_key < b.name_key
GROUP BY key_a, key_b
HAVING articles >= 2
