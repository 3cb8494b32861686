SELECT (CASE WHEN regexp_full_match(published_at, {iso}) THEN try_cast(published_at AS TIMESTAMPTZ) END AT TIME ZONE 'UTC')::DATE AS day,
       category, count(*) AS rows, count(DISTINCT url) AS urls
FROM news_processed GROUP BY 1, 2
