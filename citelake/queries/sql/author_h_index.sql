WITH credits AS (
    SELECT DISTINCT author_id, source_id FROM {{gold_authors_build}} WHERE concat(last_name, fore_name, initials) <> ''
),
cites AS (SELECT * FROM {{article_links}} WHERE link_type = 'Cites' AND to_current),
papers AS (
    SELECT credits.author_id, count(cites.source_id) AS citers, count(own.source_id) AS own_citers,
        row_number() OVER (PARTITION BY credits.author_id ORDER BY citers DESC) AS place
    FROM credits
    LEFT JOIN cites ON cites.target_id = credits.source_id
    LEFT JOIN credits AS own ON own.source_id = cites.source_id AND own.author_id = credits.author_id
    GROUP BY credits.author_id, credits.source_id
)
SELECT author_id, count(*) AS articles, sum(citers)::BIGINT AS citations,
    sum(own_citers)::BIGINT AS self_citations, (count(*) FILTER (citers >= place))::INT AS h_index
FROM papers
GROUP BY author_id
