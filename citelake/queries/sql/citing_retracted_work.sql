WITH links AS {{article_links}}
SELECT source_id, target_id AS cited_id,
    (
        SELECT min(source_id) FROM links AS notice
        WHERE notice.link_type = 'RetractionOf' AND notice.target_id = links.target_id
    ) AS notice_id,
    NOT to_current AND target_id IN (SELECT pmid FROM {{staged_events}} WHERE pmid IS NOT NULL) AS deleted
FROM links
WHERE link_type = 'Cites' AND (notice_id IS NOT NULL OR deleted)
