SELECT name_key, count(DISTINCT source_id) AS articles,
    count(*) FILTER (author_rank = 1) AS first_authored,
    count(*) FILTER (author_rank = byline_length) AS last_authored,
    min(publication_year) AS first_year, max(publication_year) AS last_year,
    first(author.affiliations[1] ORDER BY publication_date DESC NULLS LAST, source_id DESC, author_rank)
        FILTER (author.affiliations[1] IS NOT NULL) AS latest_affiliation
FROM {{byline_entries}}
WHERE name_key <> '||'
GROUP BY name_key
