WITH good AS (
  SELECT response_id, CAST(json_extract(body, '$.articles') AS JSON[]) AS arr
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM feed_responses)
  WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.articles') = 'ARRAY'),
e AS (SELECT response_id, unnest(arr) AS e, unnest(range(len(arr))) AS pos FROM good)
SELECT response_id, CAST(pos AS INTEGER) AS pos, e->>'$.source.name' AS source_name, e->>'$.title' AS title,
       e->>'$.content' AS content, e->>'$.url' AS url, e->>'$.publishedAt' AS published_at
FROM e
