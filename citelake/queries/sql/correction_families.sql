WITH RECURSIVE links AS (
    SELECT * FROM {{article_links}} WHERE to_current AND link_type IN ('UpdateOf', 'ErratumFor', 'RetractionOf')
),
edges (a, b) AS (SELECT source_id, target_id FROM links UNION SELECT target_id, source_id FROM links),
relatives (a, b) AS (
    SELECT * FROM edges
    UNION
    SELECT relatives.a, edges.b FROM relatives JOIN edges ON relatives.b = edges.a
)
SELECT a AS source_id, min(b) AS family_id, count(*) AS family_size,
    first(b ORDER BY publication_date DESC NULLS LAST, b DESC) AS newest_id,
    bool_or(b IN (SELECT source_id FROM links WHERE link_type = 'RetractionOf')) AS has_retraction
FROM relatives JOIN {{current_articles}} AS article ON article.source_id = b
GROUP BY a
