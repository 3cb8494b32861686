WITH good AS (
  SELECT topic, CAST(json_extract(body, '$.articles') AS JSON[]) AS arr
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM feed_responses)
  WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.articles') = 'ARRAY'),
e AS (SELECT topic, unnest(arr) AS e FROM good),
u AS (
  SELECT topic, e->>'$.url' AS url,
         max(CASE WHEN regexp_full_match(e->>'$.publishedAt', {iso}) THEN try_cast(e->>'$.publishedAt' AS TIMESTAMPTZ) END) AS published_ts
  FROM e WHERE json_type(e, '$.url') = 'VARCHAR' GROUP BY 1, 2),
r AS (SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY published_ts DESC, url ASC) AS rank, url, published_ts
      FROM u WHERE published_ts IS NOT NULL)
SELECT topic, CAST(rank AS INTEGER) AS rank, url, published_ts FROM r WHERE rank <= 10
