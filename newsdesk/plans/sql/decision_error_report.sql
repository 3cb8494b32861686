SELECT (decided_at AT TIME ZONE 'UTC')::DATE AS day, category, count(*) AS decisions, count(DISTINCT article_id) AS articles,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       count(*) FILTER (WHERE action IS NOT NULL AND action NOT IN ('no_action', 'trigger_fraud_alert', 'analyze_rate_change',
         'forward_to_risk_team', 'forward_to_monitoring_team', 'trigger_emergency_alert', 'forward_to_security_ops', 'flag_for_gov_review')) AS unknown_action
FROM decision_log GROUP BY 1, 2
