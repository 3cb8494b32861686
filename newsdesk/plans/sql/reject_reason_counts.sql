WITH {decoded}, r AS (
  SELECT msg_offset, (kafka_ts AT TIME ZONE 'UTC')::DATE AS day,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'not_json_object'
         WHEN s IS NULL THEN 'invalid_utf8'
         WHEN payload IS NULL THEN 'not_json_object'
         WHEN NOT list_has_all(json_keys(payload), ['title', 'content', 'url', 'published_at', 'category']) THEN 'missing_keys'
    END AS reject_reason
  FROM decoded)
SELECT day, reject_reason, count(*) AS messages, min(msg_offset) AS first_offset
FROM r WHERE reject_reason IS NOT NULL GROUP BY day, reject_reason
