SELECT source_id, publication_year, publication_date,
    CASE WHEN publication_date IS NULL THEN 'invalid'
         WHEN pub_year IS NULL THEN 'unknown'
         WHEN stated_month IS NULL THEN 'year'
         WHEN stated_day IS NULL THEN 'month'
         ELSE 'day' END AS date_precision
FROM {{current_articles}}
