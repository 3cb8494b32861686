WITH c(category, action, severity, status) AS (VALUES
  ('banking', 'trigger_fraud_alert', 'WARNING', 'Fraud alert triggered.'),
  ('banking', 'analyze_rate_change', 'INFO', 'Interest rate analysis done.'),
  ('banking', 'forward_to_risk_team', 'INFO', 'Escalated to risk team.'),
  ('banking', 'forward_to_monitoring_team', 'INFO', 'Escalated to special monitoring team.'),
  ('terrorism', 'trigger_emergency_alert', 'WARNING', 'Emergency alert triggered.'),
  ('terrorism', 'forward_to_security_ops', 'INFO', 'Security team notified.'),
  ('terrorism', 'flag_for_gov_review', 'INFO', 'Flagged for manual government review.'))
SELECT d.decision_id, d.category, d.action, c.action IS NOT NULL AS known, c.severity AS catalog_severity, c.status AS catalog_status
FROM decision_log d LEFT JOIN c ON c.category = d.category AND c.action = d.action
