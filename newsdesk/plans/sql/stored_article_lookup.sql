WITH good AS (
  SELECT response_id, requested_at, CAST(json_extract(body, '$.articles') AS JSON[]) AS arr
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM feed_responses)
  WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.articles') = 'ARRAY'),
e AS (SELECT response_id, requested_at, unnest(arr) AS e FROM good),
u AS (SELECT response_id, requested_at, e->>'$.url' AS url FROM e WHERE json_type(e, '$.url') = 'VARCHAR'),
newest AS (SELECT response_id, requested_at FROM u ORDER BY requested_at DESC NULLS LAST, response_id DESC LIMIT 1)
SELECT url, (SELECT count(*) FROM news_processed p WHERE p.url = n.url) AS stored_rows
FROM (SELECT DISTINCT u.url FROM u JOIN newest USING (response_id)) n
