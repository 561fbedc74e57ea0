-- The staged events that have a PMID, with the columns that the current table derives from them.
WITH months AS (
    SELECT unnest([lower(strftime(first_day, '%B')), lower(strftime(first_day, '%b'))]) AS name,
        month(first_day) AS named_month
    FROM generate_series(DATE '2000-01-01', DATE '2000-12-01', INTERVAL 1 MONTH) AS calendar (first_day)
)
SELECT event.*,
    pmid AS source_id,
    sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(pmid)) AS digest,
    digest[1:8] || '-' || digest[9:12] || '-5' || digest[14:16] || '-'
        || printf('%x', 8 + ('0x' || digest[17])::INT % 4) || digest[18:20] || '-' || digest[21:32] AS record_uuid,
    CASE WHEN regexp_full_match(pub_year, '[0-9]+') THEN try_cast(pub_year AS INT) END AS publication_year,
    CASE WHEN regexp_full_match(pub_month, '[0-9]+') THEN pub_month ELSE named_month::VARCHAR END AS stated_month,
    CASE WHEN regexp_full_match(pub_day, '[0-9]+') THEN pub_day END AS stated_day,
    CASE WHEN pub_year IS NULL OR publication_year BETWEEN 1 AND 9999 THEN
        try(make_date(
            coalesce(publication_year, 1900), coalesce(stated_month, '1')::INT, coalesce(stated_day, '1')::INT
        ))
    END AS publication_date,
    abstract_text IS NOT NULL AND coalesce(list_contains(language_codes, 'eng'), false) AS in_knowledge
FROM {{staged_events}} AS event
LEFT JOIN months ON months.name = lower(pub_month)
WHERE pmid IS NOT NULL
