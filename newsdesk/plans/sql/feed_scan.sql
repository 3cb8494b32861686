WITH r AS (
  SELECT response_id, topic, http_status,
         CASE WHEN json_type(b) = 'OBJECT' AND json_type(b, '$.articles') = 'ARRAY'
              THEN CAST(json_extract(b, '$.articles') AS JSON[]) END AS arr
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM feed_responses))
SELECT response_id, topic, http_status, CAST(len(arr) AS INTEGER) AS n_articles,
       list_transform(arr, lambda e: {'title': e->>'$.title', 'content': e->>'$.content', 'url': e->>'$.url', 'publishedAt': e->>'$.publishedAt'}) AS articles
FROM r
