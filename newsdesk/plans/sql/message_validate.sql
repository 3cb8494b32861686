WITH {decoded}, r AS (
  SELECT msg_offset,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'not_json_object'
         WHEN s IS NULL THEN 'invalid_utf8'
         WHEN payload IS NULL THEN 'not_json_object'
         WHEN NOT list_has_all(json_keys(payload), ['title', 'content', 'url', 'published_at', 'category']) THEN 'missing_keys'
    END AS reject_reason
  FROM decoded)
SELECT msg_offset, reject_reason IS NULL AS valid, reject_reason FROM r
