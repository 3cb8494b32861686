WITH c(category, action, phrase) AS (VALUES
  ('banking', 'trigger_fraud_alert', 'trigger fraud alert'),
  ('banking', 'analyze_rate_change', 'analyze rate change'),
  ('banking', 'forward_to_risk_team', 'forward to risk team'),
  ('banking', 'forward_to_monitoring_team', 'forward to special monitoring team'),
  ('terrorism', 'trigger_emergency_alert', 'trigger emergency alert'),
  ('terrorism', 'forward_to_security_ops', 'forward to security team'),
  ('terrorism', 'flag_for_gov_review', 'flag for government review'))
SELECT p.url, p.category, c.action, 'ERROR' AS severity, 'Error: Could not ' || c.phrase || ' due to missing information.' AS status
FROM news_processed p JOIN c ON c.category = p.category
WHERE p.title IS NULL
