WITH {decoded}, {latest}, x AS (
  SELECT msg_offset, coalesce(length(trim(content, {ws})) >= 50, false) AS passes, sha256(substring(content, 1, 3000)) AS h FROM decoded),
j AS (
  SELECT x.msg_offset, x.passes,
         s.task IS NOT NULL AND s.error IS NULL AS s_ok, coalesce(trim(s.reply, {ws}), '') AS s_r,
         l.task IS NOT NULL AND l.error IS NULL AS l_ok, lower(coalesce(trim(l.reply, {ws}), '')) AS l_r
  FROM x LEFT JOIN latest s ON s.task = 'summary' AND s.input_sha256 = x.h AND x.passes
         LEFT JOIN latest l ON l.task = 'label' AND l.input_sha256 = x.h AND x.passes)
SELECT msg_offset,
  CASE WHEN NOT passes THEN 'gated' WHEN NOT s_ok THEN 'failed' WHEN s_r = '' THEN 'empty'
       WHEN lower(s_r) = 'unknown' THEN 'abstained' ELSE 'ok' END AS summary_reason,
  CASE WHEN NOT passes THEN 'gated' WHEN NOT l_ok THEN 'failed' WHEN l_r = 'unknown' THEN 'abstained'
       WHEN l_r NOT IN ('sports', 'pharma', 'technology', 'banking', 'startups', 'terrorism') THEN 'invalid' ELSE 'ok' END AS label_reason
FROM j
