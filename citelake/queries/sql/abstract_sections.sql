SELECT source_id, section_rank::INT AS section_rank,
    section ->> '$."@Label"' AS label, section ->> '$."@NlmCategory"' AS category, TEXT(section) AS text
FROM (
    SELECT source_id, unnest(sections) AS section, generate_subscripts(sections, 1) AS section_rank
    FROM {{current_articles}}
)
