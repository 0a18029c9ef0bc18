-- Median and IQR per model input over training rows; divisor 1 when the IQR is 0.
WITH long AS (
    SELECT p.position - 1 AS position, p.value
    FROM capped_training_inputs t,
         LATERAL (SELECT unnest(generate_series(1, 35)) AS position,
                         unnest(t.features) AS value) p
    WHERE t.split = 'train'
), q AS (
    SELECT position, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM long GROUP BY position
)
SELECT CAST(position AS INTEGER) AS position,
       (['gender_encoded', 'customer_type_encoded', 'region_encoded', 'tenure_days',
         'tenure_risk_score', 'total_transactions', 'transaction_frequency',
         'transactions_last_30d', 'days_since_last_transaction', 'inactivity_risk_score',
         'total_support_cases', 'complaint_rate', 'has_open_complaint',
         'has_high_priority_complaint', 'avg_resolution_days', 'total_digital_sessions',
         'app_usage_frequency', 'is_digitally_active', 'sessions_last_30d',
         'days_since_last_engagement', 'has_rm_attention', 'engagement_health_score',
         'churn_risk_score', 'inactivity_complaint_risk', 'tenure_engagement_ratio',
         'digital_transaction_ratio', 'recent_activity_score', 'avg_sessions_per_month',
         'avg_transactions_per_month', 'combined_risk', 'engagement_decline',
         'transaction_decline', 'high_inactivity', 'complaint_severity',
         'overall_risk_flag'])[position + 1] AS feature,
       median, iqr, CASE WHEN iqr = 0 THEN 1.0 ELSE iqr END AS divisor
FROM q
