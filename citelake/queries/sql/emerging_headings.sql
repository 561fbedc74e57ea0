WITH indexed AS (
    SELECT headings,
        publication_year BETWEEN 2015 AND 2019 AS is_earlier, count(*) FILTER (is_earlier) OVER () AS all_earlier,
        publication_year BETWEEN 2020 AND 2024 AS is_recent, count(*) FILTER (is_recent) OVER () AS all_recent
    FROM {{stored_articles}}
    WHERE len(headings) > 0
)
SELECT descriptor_ui, count(*) FILTER (is_earlier) AS earlier, count(*) FILTER (is_recent) AS recent,
    (recent + 1) * (all_earlier + 1) / ((earlier + 1) * (all_recent + 1)) AS growth
FROM (SELECT *, unnest(headings) AS descriptor_ui FROM indexed)
GROUP BY descriptor_ui, all_earlier, all_recent
HAVING recent >= 3 AND (recent + 1) * (all_earlier + 1) >= 2 * (earlier + 1) * (all_recent + 1)
