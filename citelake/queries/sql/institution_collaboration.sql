WITH infos AS (
    SELECT source_id, unnest(list_append(author -> '$.AffiliationInfo[*]', author -> '$.AffiliationInfo')) AS info
    FROM (SELECT source_id, unnest(authors) AS author FROM {{current_articles}})
),
places AS (
    SELECT DISTINCT source_id, lower(trim(coalesce(pieces[2], pieces[1]), ' ')) AS institution
    FROM (SELECT source_id, string_split(TEXT(info -> '$.Affiliation'), ',') AS pieces FROM infos)
    WHERE institution <> ''
)
SELECT a.institution AS institution_a, b.institution AS institution_b, count(*) AS articles
FROM places AS a JOIN places AS b ON a.source_id = b.source_id AND a.institution < b.institution
GROUP BY ALL
