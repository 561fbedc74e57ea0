-- One row per entry of the stored articles' bylines.
SELECT source_id, publication_year, publication_date,
    len(authors) AS byline_length,
    generate_subscripts(authors, 1) AS author_rank,
    unnest(authors) AS author,
    unnest(byline) AS name_key
FROM {{stored_articles}}
