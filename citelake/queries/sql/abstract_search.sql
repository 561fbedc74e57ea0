WITH corpus AS (
    SELECT source_id,
        [lower(run) FOR run IN regexp_extract_all(concat(title, ' ', abstract_text), '[\pL\p{Nd}]+')] AS words,
        len(words) AS length, avg(length) OVER () AS mean_length, count(*) OVER () AS total
    FROM {{stored_articles}}
    WHERE in_knowledge
),
hits AS (
    SELECT source_id, length, mean_length, total, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM corpus)
    WHERE word IN ('chronic', 'receptor', 'resistance')
    GROUP BY source_id, word, length, mean_length, total
),
scores AS (
    SELECT source_id, sum(
        ln(1 + (total - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean_length))
    ) AS score
    FROM hits
    GROUP BY source_id
)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, source_id))::INT AS hit_rank, source_id, score
FROM scores
QUALIFY hit_rank <= 100
