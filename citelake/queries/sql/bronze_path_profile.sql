WITH RECURSIVE nodes (feed, record, path, node) AS (
    SELECT feed, row_number() OVER (), NULL::VARCHAR, document
    FROM {{raw_records}}
    WHERE json_type(document) = 'OBJECT'
    UNION ALL
    SELECT feed, record,
        CASE json_type(node) WHEN 'ARRAY' THEN nodes.path || '[]' ELSE concat_ws('.', nodes.path, child.key) END,
        child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT path,
    CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
         WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
    count(DISTINCT record) FILTER (feed = 'baseline') AS baseline_rows,
    count(DISTINCT record) FILTER (feed = 'updates') AS update_rows,
    count(*) AS occurrences
FROM nodes
WHERE path IS NOT NULL
GROUP BY ALL
