SELECT edition, source_id, publication_year, title
FROM (SELECT *, unnest(['eng', 'ger', '']) AS edition FROM {{stored_articles}})
WHERE abstract_text IS NOT NULL AND (edition = '' OR list_contains(languages, edition))
