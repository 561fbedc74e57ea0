WITH articles AS {{stored_articles}}
SELECT descriptor_ui,
    (row_number() OVER (PARTITION BY descriptor_ui ORDER BY count(*) DESC, name_key))::INT AS expert_rank,
    name_key, count(*) AS articles
FROM (SELECT source_id, unnest(major_headings) AS descriptor_ui FROM articles)
JOIN (SELECT source_id, unnest(name_keys) AS name_key FROM articles) USING (source_id)
GROUP BY descriptor_ui, name_key
QUALIFY expert_rank <= 5
