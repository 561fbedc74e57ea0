WITH events AS {{valid_events}}
SELECT this.pmid, row_number() OVER (PARTITION BY this.pmid ORDER BY this.turn) AS version,
    this.file_name, this.ingestion_ts, this.title,
    next.operation AS closed_by, next.file_name AS closed_in, next.turn IS NULL AS is_current
FROM events AS this
LEFT JOIN events AS next ON next.pmid = this.pmid AND next.turn = this.turn + 1
WHERE this.operation = 'upsert'
