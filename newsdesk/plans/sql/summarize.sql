WITH {decoded}, {latest}, x AS (
  SELECT msg_offset, coalesce(length(trim(content, {ws})) >= 50, false) AS passes, sha256(substring(content, 1, 3000)) AS h FROM decoded)
SELECT msg_offset,
  CASE WHEN NOT passes OR l.task IS NULL OR l.error IS NOT NULL OR coalesce(trim(l.reply, {ws}), '') = '' THEN 'unknown'
       ELSE trim(l.reply, {ws}) END AS summary
FROM x LEFT JOIN latest l ON l.task = 'summary' AND l.input_sha256 = x.h AND x.passes
