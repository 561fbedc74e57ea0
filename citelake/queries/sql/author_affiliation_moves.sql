WITH yearly AS (
    SELECT name_key, publication_year, author.affiliations[1] AS affiliation
    FROM {{byline_entries}}
    WHERE name_key <> '||' AND publication_year IS NOT NULL AND affiliation IS NOT NULL
    GROUP BY name_key, publication_year, affiliation
    QUALIFY row_number() OVER (
        PARTITION BY name_key, publication_year ORDER BY count(DISTINCT source_id) DESC, affiliation
    ) = 1
)
SELECT name_key, publication_year AS move_year, lag(publication_year) OVER career AS previous_year,
    lag(affiliation) OVER career AS from_affiliation, affiliation AS to_affiliation
FROM yearly
WINDOW career AS (PARTITION BY name_key ORDER BY publication_year)
QUALIFY from_affiliation <> to_affiliation
