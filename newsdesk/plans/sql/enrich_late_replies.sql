WITH {decoded}, inputs AS (
  SELECT *, kafka_ts + INTERVAL 24 HOUR AS deadline,
         CASE WHEN length(trim(content, {ws})) >= 50 THEN sha256(substring(content, 1, 3000)) END AS input_sha256
  FROM decoded
), first_replies AS (
  SELECT task, input_sha256, min({'at': replied_at, 'id': request_id, 'reply': reply}) AS r
  FROM model_replies WHERE error IS NULL GROUP BY task, input_sha256
), joined AS (
  SELECT i.*, CASE WHEN s.r.at <= deadline THEN s.r END AS told, CASE WHEN l.r.at <= deadline THEN l.r END AS filed
  FROM inputs i
  LEFT JOIN first_replies s ON s.task = 'summary' AND s.input_sha256 = i.input_sha256
  LEFT JOIN first_replies l ON l.task = 'label' AND l.input_sha256 = i.input_sha256
)
SELECT msg_offset, title, coalesce(nullif(trim(told.reply, {ws}), ''), 'unknown') AS summary,
       CASE WHEN lower(trim(filed.reply, {ws})) IN ('sports', 'pharma', 'technology', 'banking', 'startups', 'terrorism')
            THEN lower(trim(filed.reply, {ws})) ELSE 'unknown' END AS category,
       url, published_at,
       CASE WHEN input_sha256 IS NULL THEN kafka_ts WHEN told IS NULL OR filed IS NULL THEN deadline
            ELSE greatest(kafka_ts, told.at, filed.at) END AS left_at
FROM joined
