WITH dated AS (
    SELECT *, count(*) OVER (PARTITION BY publication_year) AS total
    FROM {{stored_articles}}
    WHERE publication_year IS NOT NULL AND len(headings) > 0
)
SELECT publication_year,
    (row_number() OVER (PARTITION BY publication_year ORDER BY count(*) DESC, descriptor_ui))::INT AS heading_rank,
    descriptor_ui, count(*) AS articles,
    count(*) FILTER (list_contains(major_headings, descriptor_ui)) AS major_articles, count(*) / total AS share
FROM (SELECT *, unnest(headings) AS descriptor_ui FROM dated)
GROUP BY publication_year, descriptor_ui, total
QUALIFY heading_rank <= 10
