WITH {latest}, p AS (
  SELECT row_number() OVER () AS rid, title, summary, url, category FROM news_processed WHERE category = 'banking'),
r AS (
  SELECT p.*, CASE WHEN url IS NOT NULL THEN sha256(url) END AS article_id,
         l.task IS NULL OR l.error IS NOT NULL AS failed,
         CASE WHEN l.task IS NULL OR l.error IS NOT NULL THEN []::VARCHAR[]
              ELSE list_distinct(list_filter(list_transform(string_split(coalesce(l.reply, ''), ','), lambda i: lower(trim(i, {ws}))), lambda i: i <> '')) END AS items
  FROM p LEFT JOIN latest l ON l.task = 'banking_route' AND l.input_sha256 = sha256(coalesce(p.title, '') || chr(10) || p.summary)),
k(action) AS (SELECT unnest(['trigger_fraud_alert', 'analyze_rate_change', 'forward_to_risk_team', 'forward_to_monitoring_team']))
SELECT article_id, title, url, list_sort(list_filter(items, lambda i: i IN ('trigger_fraud_alert', 'analyze_rate_change', 'forward_to_risk_team', 'forward_to_monitoring_team'))) AS actions,
  CASE WHEN failed THEN 'failed' WHEN len(list_filter(items, lambda i: i NOT IN ('trigger_fraud_alert', 'analyze_rate_change', 'forward_to_risk_team', 'forward_to_monitoring_team'))) > 0 THEN 'invalid'
       WHEN len(items) = 0 THEN 'none' ELSE 'ok' END AS outcome
FROM r
