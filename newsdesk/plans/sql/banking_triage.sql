WITH {latest}, p AS (
  SELECT row_number() OVER () AS rid, title, summary, url, category FROM news_processed WHERE category = 'banking'),
r AS (
  SELECT p.*, CASE WHEN url IS NOT NULL THEN sha256(url) END AS article_id,
         l.task IS NULL OR l.error IS NOT NULL AS failed,
         CASE WHEN l.task IS NULL OR l.error IS NOT NULL THEN []::VARCHAR[]
              ELSE list_distinct(list_filter(list_transform(string_split(coalesce(l.reply, ''), ','), lambda i: lower(trim(i, {ws}))), lambda i: i <> '')) END AS items
  FROM p LEFT JOIN latest l ON l.task = 'banking_route' AND l.input_sha256 = sha256(coalesce(p.title, '') || chr(10) || p.summary)),
k(action) AS (SELECT unnest(['trigger_fraud_alert', 'analyze_rate_change', 'forward_to_risk_team', 'forward_to_monitoring_team'])), c(action, severity, status, phrase) AS (VALUES
  ('trigger_fraud_alert', 'WARNING', 'Fraud alert triggered.', 'trigger fraud alert'),
  ('analyze_rate_change', 'INFO', 'Interest rate analysis done.', 'analyze rate change'),
  ('forward_to_risk_team', 'INFO', 'Escalated to risk team.', 'forward to risk team'),
  ('forward_to_monitoring_team', 'INFO', 'Escalated to special monitoring team.', 'forward to special monitoring team'))
SELECT r.article_id, r.title, r.url, r.category, c.action,
       CASE WHEN r.title IS NULL THEN 'ERROR' ELSE c.severity END AS severity,
       CASE WHEN r.title IS NULL THEN 'Error: Could not ' || c.phrase || ' due to missing information.' ELSE c.status END AS status,
       CASE WHEN r.title IS NULL THEN 'missing_title' END AS error
FROM r JOIN c ON list_contains(r.items, c.action) WHERE NOT r.failed
UNION ALL
SELECT article_id, title, url, category, NULL, NULL, NULL, 'invalid_action' FROM r
WHERE NOT failed AND len(list_filter(items, lambda i: i NOT IN ('trigger_fraud_alert', 'analyze_rate_change', 'forward_to_risk_team', 'forward_to_monitoring_team'))) > 0
UNION ALL
SELECT article_id, title, url, category, NULL, NULL, NULL, 'model_error' FROM r WHERE failed
UNION ALL
SELECT article_id, title, url, category, 'no_action' AS action, NULL AS severity, NULL AS status, NULL AS error FROM r WHERE NOT failed AND len(items) = 0
