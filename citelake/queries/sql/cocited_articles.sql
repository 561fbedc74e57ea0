WITH cites AS (
    SELECT *, count(*) OVER (PARTITION BY target_id) AS own
    FROM {{article_links}}
    WHERE link_type = 'Cites' AND to_current
)
SELECT a.target_id AS id_a, b.target_id AS id_b, count(*) AS citers, citers / sqrt(a.own * b.own) AS strength
FROM cites AS a JOIN cites AS b ON a.source_id = b.source_id AND a.target_id < b.target_id
GROUP BY id_a, id_b, a.own, b.own
HAVING citers >= 2
