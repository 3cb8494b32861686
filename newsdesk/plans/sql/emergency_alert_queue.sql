WITH {latest}, p AS (
  SELECT row_number() OVER () AS rid, title, summary, url, category FROM news_processed WHERE category = 'terrorism'),
r AS (
  SELECT p.*, CASE WHEN url IS NOT NULL THEN sha256(url) END AS article_id,
         l.task IS NULL OR l.error IS NOT NULL AS failed,
         CASE WHEN l.task IS NULL OR l.error IS NOT NULL THEN []::VARCHAR[]
              ELSE list_distinct(list_filter(list_transform(string_split(coalesce(l.reply, ''), ','), lambda i: lower(trim(i, {ws}))), lambda i: i <> '')) END AS items
  FROM p LEFT JOIN latest l ON l.task = 'terrorism_route' AND l.input_sha256 = sha256(coalesce(p.title, '') || chr(10) || p.summary)),
k(action) AS (SELECT unnest(['trigger_emergency_alert', 'forward_to_security_ops', 'flag_for_gov_review']))
SELECT article_id, title, url, CASE WHEN title IS NULL THEN 'ERROR' ELSE 'WARNING' END AS severity,
       CASE WHEN title IS NULL THEN 'Error: Could not trigger emergency alert due to missing information.' ELSE 'Emergency alert triggered.' END AS status
FROM r WHERE NOT failed AND (list_contains(items, 'trigger_emergency_alert'))
