WITH {decoded}, {latest}, x AS (
  SELECT sha256(substring(content, 1, 3000)) AS h, count(*) AS messages FROM decoded
  WHERE coalesce(length(trim(content, {ws})) >= 50, false) GROUP BY 1),
t AS (SELECT unnest(['summary', 'label']) AS task)
SELECT t.task, x.h AS input_sha256, x.messages
FROM x CROSS JOIN t LEFT JOIN latest l ON l.task = t.task AND l.input_sha256 = x.h
WHERE l.task IS NULL OR l.error IS NOT NULL
