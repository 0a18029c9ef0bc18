-- The 35 inputs as one array; null, NaN and infinities become 0.
SELECT unified_customer_id,
       list_transform([gender_encoded, customer_type_encoded, region_encoded, tenure_days,
           tenure_risk_score, total_transactions, transaction_frequency, transactions_last_30d,
           days_since_last_transaction, inactivity_risk_score, total_support_cases,
           complaint_rate, has_open_complaint, has_high_priority_complaint, avg_resolution_days,
           total_digital_sessions, app_usage_frequency, is_digitally_active, sessions_last_30d,
           days_since_last_engagement, has_rm_attention, engagement_health_score,
           churn_risk_score, inactivity_complaint_risk, tenure_engagement_ratio,
           digital_transaction_ratio, recent_activity_score, avg_sessions_per_month,
           avg_transactions_per_month, combined_risk, engagement_decline, transaction_decline,
           high_inactivity, complaint_severity, overall_risk_flag]::DOUBLE[],
           lambda x: CASE WHEN x IS NULL OR isnan(x) OR isinf(x) THEN 0.0 ELSE x END) AS features
FROM model_inputs
