SELECT source_id, winner.file_name AS deleted_in, article.title,
    coalesce(len(authors), 0) AS author_rows, coalesce(len(mesh_terms), 0) AS mesh_rows, in_knowledge
FROM {{stored_articles}} AS article
JOIN {{unmerged_winners}} AS winner ON pmid = source_id
WHERE operation = 'delete'
