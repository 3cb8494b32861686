WITH k(category, action) AS (VALUES
  ('banking', 'trigger_fraud_alert'), ('banking', 'analyze_rate_change'), ('banking', 'forward_to_risk_team'),
  ('banking', 'forward_to_monitoring_team'), ('terrorism', 'trigger_emergency_alert'),
  ('terrorism', 'forward_to_security_ops'), ('terrorism', 'flag_for_gov_review')),
x AS (
  SELECT category, url, CASE WHEN url IS NULL THEN {'t': title, 's': summary} END AS nameless,
         sha256(coalesce(title, '') || chr(10) || summary) AS h
  FROM news_processed WHERE category IN ('banking', 'terrorism')),
best AS (
  SELECT task, input_sha256, max(replied_at) AS replied_at, arg_max({'reply': reply, 'error': error}, (replied_at, request_id)) AS r
  FROM model_replies GROUP BY task, input_sha256),
i AS (
  SELECT x.*, b.replied_at,
         list_filter(list_transform(string_split(coalesce(b.r.reply, ''), ','), lambda i: lower(trim(i, {ws}))), lambda i: i <> '') AS items
  FROM x JOIN best b ON b.task = x.category || '_route' AND b.input_sha256 = x.h WHERE b.r.error IS NULL),
q AS (
  SELECT k.category, k.action, i.url, i.nameless, max(i.replied_at) AS queued_at
  FROM i JOIN k ON k.category = i.category
   AND (list_contains(i.items, k.action) OR (len(i.items) = 0 AND k.action = 'flag_for_gov_review'))
  GROUP BY ALL),
w AS (
  SELECT q.*, NOT EXISTS (SELECT 1 FROM decision_log d WHERE d.action = q.action AND d.article_id = sha256(q.url)
                          AND d.decided_at > q.queued_at) AS waits FROM q)
SELECT k.category, k.action, count(w.action) AS queued, count(*) FILTER (w.waits) AS waiting,
       min(w.queued_at) FILTER (w.waits) AS oldest_waiting
FROM k LEFT JOIN w ON w.action = k.action GROUP BY k.category, k.action
