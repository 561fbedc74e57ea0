-- The rows of both raw tables, with the parsed document.
SELECT *, try_cast(raw_data AS JSON) AS document
FROM (SELECT 'baseline' AS feed, * FROM bronze_baseline UNION ALL SELECT 'updates', * FROM bronze_updates)
