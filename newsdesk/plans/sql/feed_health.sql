WITH o AS (
  SELECT topic,
    CASE WHEN http_status <> 200 THEN 'http_error'
         WHEN body IS NULL THEN 'no_body'
         WHEN b IS NULL OR json_type(b) <> 'OBJECT' THEN 'bad_json'
         WHEN coalesce(json_type(b, '$.articles'), '') <> 'ARRAY' THEN 'no_articles'
         WHEN json_array_length(b, '$.articles') = 0 THEN 'empty'
         ELSE 'ok' END AS outcome
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM feed_responses))
SELECT topic, outcome, count(*) AS responses FROM o GROUP BY topic, outcome
