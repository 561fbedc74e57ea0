-- The distinct links from current articles to other PMIDs.
WITH articles AS {{current_articles}},
nodes AS (SELECT source_id, citation -> '$.CommentsCorrectionsList.CommentsCorrections' AS node FROM articles),
links AS (
    SELECT DISTINCT source_id, link ->> '$."@RefType"' AS link_type, TEXT(link -> '$.PMID[0]') AS target_id
    FROM (
        SELECT source_id, unnest(CASE json_type(node) WHEN 'ARRAY' THEN node -> '$[*]' ELSE [node] END) AS link
        FROM nodes
    )
)
SELECT *, target_id IN (SELECT source_id FROM articles) AS to_current FROM links WHERE target_id <> source_id
