WITH substances AS (
    SELECT *, count(*) OVER (PARTITION BY substance_ui) AS total
    FROM (
        SELECT DISTINCT source_id,
            unnest(citation ->> '$.ChemicalList.Chemical[*].NameOfSubstance[*]."@UI"') AS substance_ui
        FROM {{current_articles}}
    )
)
SELECT substance_ui, descriptor_ui, count(DISTINCT source_id) AS articles, articles / total AS share
FROM substances JOIN {{gold_mesh_build}} USING (source_id)
WHERE substance_ui <> '' AND descriptor_ui <> ''
GROUP BY substance_ui, descriptor_ui, total
HAVING articles >= 2
