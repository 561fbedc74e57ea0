WITH acting AS (SELECT * FROM {{valid_events}} QUALIFY turn = max(turn) OVER (PARTITION BY pmid, file_name)),
compared AS (
    SELECT *, coalesce(lag(operation) OVER (PARTITION BY pmid ORDER BY turn) = 'upsert', false) AS was_live
    FROM acting
),
files AS (
    SELECT file_name,
        count(*) FILTER (operation = 'upsert' AND NOT was_live) AS inserted,
        count(*) FILTER (operation = 'upsert' AND was_live) AS updated,
        count(*) FILTER (operation = 'delete' AND was_live) AS deleted,
        count(*) FILTER (operation = 'delete' AND NOT was_live) AS void_deletes
    FROM compared
    GROUP BY file_name
)
SELECT *, (sum(inserted - deleted) OVER (ORDER BY file_name))::BIGINT AS live_after FROM files
