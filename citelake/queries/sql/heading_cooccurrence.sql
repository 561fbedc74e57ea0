WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY ui) AS own, count(DISTINCT source_id) OVER () AS total
    FROM (SELECT source_id, unnest(headings) AS ui FROM {{stored_articles}})
)
SELECT a.ui AS ui_a, b.ui AS ui_b, count(*) AS articles,
    articles * a.total / (a.own * b.own) AS lift, articles / (a.own + b.own - articles) AS jaccard
FROM uses AS a JOIN uses AS b ON a.source_id = b.source_id AND a.ui < b.ui
GROUP BY a.ui, b.ui, a.own, b.own, a.total
HAVING articles >= 3
