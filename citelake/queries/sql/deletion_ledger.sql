WITH events AS (
    SELECT *, max(turn) FILTER (operation = 'delete') OVER (PARTITION BY pmid) AS last_delete
    FROM {{valid_events}}
)
SELECT pmid,
    count(DISTINCT file_name) FILTER (operation = 'delete') AS delete_files,
    min(file_name) FILTER (operation = 'delete') AS first_deleted_in,
    max(file_name) FILTER (operation = 'delete') AS last_deleted_in,
    last(title ORDER BY turn) FILTER (operation = 'upsert' AND turn < last_delete) AS last_title,
    first(file_name ORDER BY turn) FILTER (turn > last_delete) AS reinstated_in
FROM events
WHERE last_delete IS NOT NULL
GROUP BY pmid
