WITH r AS (
  SELECT topic, count(*) AS responses,
         sum(CASE WHEN json_type(b) = 'OBJECT' AND json_type(b, '$.articles') = 'ARRAY' THEN json_array_length(b, '$.articles') ELSE 0 END) AS articles
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM feed_responses) GROUP BY topic),
t AS (SELECT topic, bool_or(active) AS active FROM feed_topics GROUP BY topic),
k AS (SELECT topic FROM t UNION SELECT topic FROM r)
SELECT k.topic, t.active, coalesce(r.responses, 0) AS responses, CAST(coalesce(r.articles, 0) AS BIGINT) AS articles,
       coalesce(r.articles, 0) = 0 AS empty
FROM k LEFT JOIN t ON t.topic = k.topic LEFT JOIN r ON r.topic = k.topic
