WITH r AS (
  SELECT response_id, topic, requested_at,
         CASE WHEN json_type(b) = 'OBJECT' AND json_type(b, '$.articles') = 'ARRAY'
              THEN CAST(json_extract(b, '$.articles') AS JSON[]) END AS arr
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM feed_responses)),
e AS (SELECT response_id, unnest(arr) AS e FROM r),
p AS (SELECT response_id, max(CASE WHEN regexp_full_match(e->>'$.publishedAt', {iso}) THEN try_cast(e->>'$.publishedAt' AS TIMESTAMPTZ) END) AS newest
      FROM e GROUP BY response_id),
g AS (SELECT r.topic, count(*) AS responses, max(r.requested_at) AS last_requested_at, max(p.newest) AS newest_published_at
      FROM r LEFT JOIN p USING (response_id) GROUP BY r.topic)
SELECT topic, responses, last_requested_at, newest_published_at,
       (epoch_us(last_requested_at) - epoch_us(newest_published_at)) / 1e6 AS lag_s
FROM g
