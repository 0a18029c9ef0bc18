-- Alerts and warnings for snapshot values past fixed thresholds (all strict).
SELECT * FROM (
    SELECT 'ALERT' AS level, 'critical_risk_pct' AS metric, critical_pct AS value,
           0.15 AS threshold FROM model_monitoring_run WHERE critical_pct > 0.15
    UNION ALL
    SELECT 'ALERT', 'high_risk_pct', high_pct, 0.25 FROM model_monitoring_run
    WHERE high_pct > 0.25
    UNION ALL
    SELECT 'ALERT', 'ml_rule_agreement_rate', ml_rule_agreement_rate, 0.60
    FROM model_monitoring_run WHERE ml_rule_agreement_rate < 0.60
    UNION ALL
    SELECT 'WARNING', 'mean_churn_probability', mean_churn_probability, 0.50
    FROM model_monitoring_run WHERE mean_churn_probability > 0.50
    UNION ALL
    SELECT 'WARNING', 'at_risk_pct', at_risk_pct, 0.50 FROM model_monitoring_run
    WHERE at_risk_pct > 0.50
)
