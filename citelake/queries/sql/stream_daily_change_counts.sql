SELECT DATE '1970-01-01' + floor(ingestion_ts / 86400)::INT AS load_date,
    count(pmid) FILTER (operation = 'upsert') AS upserts,
    count(pmid) FILTER (operation = 'delete') AS deletes,
    count(*) - upserts - deletes AS invalid,
    deletes / nullif(upserts + deletes, 0) AS delete_share,
    max(file_name) AS max_file
FROM change_events
GROUP BY load_date
