WITH entries AS (
    SELECT source_id, heading_rank,
        coalesce(term.descriptor_ui, term.descriptor_name) AS heading_key,
        sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(heading_key)) AS digest
    FROM (
        SELECT source_id, unnest(mesh_terms) AS term, generate_subscripts(mesh_terms, 1)::INT AS heading_rank
        FROM stored_citations
    )
)
SELECT source_id,
    digest[1:8] || '-' || digest[9:12] || '-5' || digest[14:16] || '-'
        || printf('%x', 8 + ('0x' || digest[17])::INT % 4) || digest[18:20] || '-' || digest[21:32] AS mesh_id,
    count(*) AS occurrences, min(heading_rank) AS first_rank, max(heading_rank) AS last_rank
FROM entries
WHERE digest IS NOT NULL
GROUP BY source_id, digest
HAVING occurrences > 1
