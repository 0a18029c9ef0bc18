-- Actions recommended by the snapshot, plus two standing reminders.
SELECT * FROM (
    SELECT 1 AS rec_id, 'review_critical_customers' AS action FROM model_monitoring_run
    WHERE critical_pct > 0.10
    UNION ALL
    SELECT 2, 'investigate_drift_retrain' FROM model_monitoring_run
    WHERE ml_rule_agreement_rate < 0.70
    UNION ALL
    SELECT 3, 'launch_engagement_campaign' FROM model_monitoring_run
    WHERE mean_churn_probability > 0.40
    UNION ALL
    SELECT 4, 'add_retention_capacity' FROM model_monitoring_run WHERE at_risk_pct > 0.40
    UNION ALL
    SELECT 5, 'run_monitoring_weekly'
    UNION ALL
    SELECT 6, 'schedule_automated_monitoring'
)
