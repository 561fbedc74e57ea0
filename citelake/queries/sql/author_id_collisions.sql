WITH entries AS (
    SELECT name_key, author.person_id,
        count(author.person_id) OVER (PARTITION BY name_key, author.person_id) AS own,
        sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(name_key)) AS digest
    FROM {{byline_entries}}
    WHERE author IS NOT NULL
)
SELECT name_key,
    digest[1:8] || '-' || digest[9:12] || '-5' || digest[14:16] || '-'
        || printf('%x', 8 + ('0x' || digest[17])::INT % 4) || digest[18:20] || '-' || digest[21:32] AS author_id,
    count(DISTINCT person_id) AS persons, count(*) AS mentions,
    count(person_id) AS identified, max(own) AS largest_person
FROM entries
GROUP BY name_key, digest
HAVING persons >= 2
