WITH entries AS (
    SELECT record_uuid, source_id, unnest(authors) AS author, generate_subscripts(authors, 1) AS author_rank
    FROM {{current_articles}}
),
named AS (
    SELECT *,
        TEXT(author -> '$.LastName') AS last_name,
        TEXT(author -> '$.ForeName') AS fore_name,
        TEXT(author -> '$.Initials') AS initials,
        concat(last_name, '|', fore_name, '|', initials) AS name_key,
        sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(name_key)) AS digest
    FROM entries
)
SELECT record_uuid, source_id, author_rank,
    digest[1:8] || '-' || digest[9:12] || '-5' || digest[14:16] || '-'
        || printf('%x', 8 + ('0x' || digest[17])::INT % 4) || digest[18:20] || '-' || digest[21:32] AS author_id,
    last_name, fore_name, initials,
    coalesce(
        TEXT(author -> '$.AffiliationInfo.Affiliation'), TEXT(author -> '$.AffiliationInfo[0].Affiliation')
    ) AS affiliation
FROM named
