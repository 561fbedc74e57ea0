-- Keys are sorted within each qualifier, which is as deep as a qualifier goes.
WITH entries AS (
    SELECT record_uuid, source_id,
        TEXT(heading -> '$.DescriptorName') AS descriptor_name,
        heading ->> '$.DescriptorName."@UI"' AS descriptor_ui,
        coalesce(descriptor_ui, descriptor_name) AS heading_key,
        sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(heading_key)) AS digest,
        heading -> '$.QualifierName' AS node,
        CASE json_type(node) WHEN 'ARRAY' THEN node -> '$[*]' ELSE [node] END AS qualifiers
    FROM (SELECT record_uuid, source_id, unnest(headings) AS heading FROM {{current_articles}})
),
written AS (
    SELECT *, array_to_string([
        CASE json_type(qualifier)
            WHEN 'OBJECT' THEN '{' || array_to_string(
                [to_json(name) || ':' || (qualifier -> ('/' || name)) FOR name IN list_sort(json_keys(qualifier))],
                ','
            ) || '}'
            ELSE coalesce(qualifier::VARCHAR, 'null')
        END
        FOR qualifier IN qualifiers
    ], ',') AS items
    FROM entries
)
SELECT record_uuid, source_id,
    digest[1:8] || '-' || digest[9:12] || '-5' || digest[14:16] || '-'
        || printf('%x', 8 + ('0x' || digest[17])::INT % 4) || digest[18:20] || '-' || digest[21:32] AS mesh_id,
    descriptor_name, descriptor_ui,
    CASE json_type(node) WHEN 'ARRAY' THEN '[' || items || ']' ELSE nullif(items, 'null') END AS qualifier_json
FROM written
