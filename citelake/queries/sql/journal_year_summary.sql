WITH articles AS (
    SELECT *, TEXT(citation -> '$.Article.Journal.ISSN') AS issn, TEXT(citation -> '$.Article.Journal.Title') AS name
    FROM {{current_articles}}
),
titles AS (
    SELECT issn, name AS journal_title FROM articles WHERE name IS NOT NULL GROUP BY issn, name
    QUALIFY row_number() OVER (PARTITION BY issn ORDER BY count(*) DESC, name) = 1
)
SELECT issn, publication_year, journal_title,
    count(*) AS articles, count(abstract_text) AS with_abstract, avg(author_count) AS mean_authors
FROM articles LEFT JOIN titles USING (issn)
GROUP BY ALL
