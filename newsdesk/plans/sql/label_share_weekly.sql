WITH d AS (
  SELECT category, (CASE WHEN regexp_full_match(published_at, {iso}) THEN try_cast(published_at AS TIMESTAMPTZ) END AT TIME ZONE 'UTC')::DATE AS day
  FROM news_processed),
c AS (SELECT date_trunc('week', day)::DATE AS week, category, count(*) AS rows FROM d GROUP BY 1, 2)
SELECT week, category, rows, rows / sum(rows) OVER (PARTITION BY week) AS share FROM c
