-- The upserts and deletes of both feeds, with their fields, lists and documents.
WITH raw AS {{raw_records}},
nodes AS (
    SELECT feed, file_name, record_index, ingestion_ts, content_hash,
        document -> '$.MedlineCitation' AS citation,
        citation -> '$.Article.Journal.JournalIssue.PubDate' AS issued,
        citation -> '$.Article.Abstract.AbstractText' AS abstract,
        CASE WHEN json_type(abstract) = 'ARRAY' THEN abstract -> '$[*]'
             WHEN json_exists(citation, '$.Article.Abstract.AbstractText') THEN [abstract] END AS sections,
        coalesce(citation -> '$.Article.AuthorList.Author[*]', []) AS authors,
        coalesce(citation -> '$.MeshHeadingList.MeshHeading[*]', []) AS headings,
        [TEXT(code) FOR code IN json_extract(citation, '$.Article.Language[*]')] AS language_codes
    FROM raw
    WHERE (document ->> '$._record_type') = 'citation'
),
blocks AS (
    SELECT *, unnest(document -> '$.DeleteCitation[*]') AS block
    FROM raw
    WHERE feed = 'updates' AND (document ->> '$._record_type') = 'delete'
)
SELECT * EXCLUDE (issued, abstract),
    'upsert' AS operation,
    TEXT(citation -> '$.PMID[0]') AS pmid,
    TEXT(citation -> '$.Article.ArticleTitle') AS title,
    list_aggregate([TEXT(section) FOR section IN sections], 'string_agg', ' ') AS abstract_text,
    TEXT(issued -> '$.Month') AS pub_month,
    TEXT(issued -> '$.Day') AS pub_day,
    TEXT(issued -> '$.MedlineDate') AS medline_date,
    coalesce(TEXT(issued -> '$.Year'), nullif(regexp_extract(medline_date, '[0-9]{4}'), '')) AS pub_year,
    [TEXT(place) FOR place IN json_extract(citation, '$.Article.ELocationID[*]')
        IF (place ->> '$."@EIdType"') = 'doi'][1] AS doi,
    list_aggregate(language_codes, 'string_agg', ',') AS languages,
    len(authors)::INT AS author_count,
    len(headings)::INT AS mesh_count
FROM nodes
UNION ALL BY NAME
SELECT feed, file_name, record_index, ingestion_ts, content_hash, 'delete' AS operation, TEXT(entry) AS pmid
FROM (SELECT *, unnest(block -> '$.PMID[*]') AS entry FROM blocks)
