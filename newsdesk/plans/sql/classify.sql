WITH {decoded}, {latest}, x AS (
  SELECT msg_offset, coalesce(length(trim(content, {ws})) >= 50, false) AS passes, sha256(substring(content, 1, 3000)) AS h FROM decoded)
SELECT msg_offset,
  CASE WHEN passes AND l.task IS NOT NULL AND l.error IS NULL
        AND lower(trim(l.reply, {ws})) IN ('sports', 'pharma', 'technology', 'banking', 'startups', 'terrorism', 'unknown')
       THEN lower(trim(l.reply, {ws})) ELSE 'unknown' END AS category
FROM x LEFT JOIN latest l ON l.task = 'label' AND l.input_sha256 = x.h AND x.passes
