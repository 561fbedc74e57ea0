SELECT heading ->> '$.DescriptorName."@UI"' AS descriptor_ui,
    count(DISTINCT source_id) AS articles, count(DISTINCT source_id) FILTER (in_knowledge) AS in_knowledge
FROM (SELECT source_id, in_knowledge, unnest(headings) AS heading FROM {{current_articles}})
WHERE descriptor_ui <> ''
GROUP BY descriptor_ui
