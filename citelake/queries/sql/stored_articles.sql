-- The stored articles with their year, their distinct headings and authors, and whether they are published.
SELECT *,
    CASE WHEN regexp_full_match(pub_year, '[0-9]+') THEN try_cast(pub_year AS INT) END AS publication_year,
    coalesce(
        list_distinct([term.descriptor_ui FOR term IN mesh_terms IF term.descriptor_ui <> '']), []
    ) AS headings,
    list_distinct(
        [term.descriptor_ui FOR term IN mesh_terms IF term.descriptor_ui <> '' AND term.major_topic = 'Y']
    ) AS major_headings,
    [concat(author.last_name, '|', author.fore_name, '|', author.initials) FOR author IN authors] AS byline,
    list_distinct([name FOR name IN byline IF name <> '||']) AS name_keys,
    coalesce(list_contains(languages, 'eng'), false) AS english,
    english AND abstract_text IS NOT NULL AS in_knowledge
FROM stored_citations
