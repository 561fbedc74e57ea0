WITH awards AS (
    SELECT source_id, publication_year, TEXT(award -> '$.Agency') AS agency, TEXT(award -> '$.GrantID') AS grant_id
    FROM (SELECT *, unnest(citation -> '$.Article.GrantList.Grant[*]') AS award FROM {{current_articles}})
    WHERE agency IS NOT NULL
),
support AS (
    SELECT *, count(*) OVER (PARTITION BY source_id) AS agencies
    FROM (SELECT DISTINCT source_id, publication_year, agency FROM awards)
)
SELECT agency, count(*) AS articles,
    (SELECT count(DISTINCT grant_id) FROM awards WHERE awards.agency = support.agency) AS grants,
    count(*) FILTER (agencies > 1) AS co_funded, sum(1 / agencies) AS fractional_articles,
    min(publication_year) AS first_year, max(publication_year) AS last_year
FROM support
GROUP BY agency
