SELECT publication_year, count(*) AS articles,
    count(title) AS with_title, count(abstract_text) AS with_abstract, count(doi) AS with_doi,
    count(*) FILTER (len(authors) > 0) AS with_authors, count(*) FILTER (len(mesh_terms) > 0) AS with_headings,
    count(*) FILTER (english) AS english, count(*) FILTER (in_knowledge) AS in_knowledge
FROM {{stored_articles}}
GROUP BY publication_year
