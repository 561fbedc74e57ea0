SELECT DISTINCT pmid, event.file_name, article.title, doi, in_knowledge
FROM change_events AS event
JOIN {{stored_articles}} AS article ON pmid = source_id AND event.file_name > article.file_name
WHERE operation = 'delete'
