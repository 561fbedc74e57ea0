WITH entries AS (
    SELECT source_id, unnest(headings) AS heading, generate_subscripts(headings, 1)::INT AS heading_rank
    FROM {{current_articles}}
),
listed AS (
    SELECT *, CASE json_type(heading, '$.QualifierName') WHEN 'ARRAY' THEN heading -> '$.QualifierName[*]'
        ELSE [heading -> '$.QualifierName'] END AS qualifiers
    FROM entries
    WHERE json_exists(heading, '$.QualifierName')
)
SELECT source_id, heading_rank, qualifier_rank,
    heading ->> '$.DescriptorName."@UI"' AS descriptor_ui,
    qualifier ->> '$."@UI"' AS qualifier_ui,
    TEXT(qualifier) AS qualifier_name,
    coalesce(
        'Y' IN (qualifier ->> '$."@MajorTopicYN"', heading ->> '$.DescriptorName."@MajorTopicYN"'), false
    ) AS is_major
FROM (
    SELECT *, unnest(qualifiers) AS qualifier, generate_subscripts(qualifiers, 1)::INT AS qualifier_rank
    FROM listed
)
