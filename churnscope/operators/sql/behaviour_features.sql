-- Tenure, transaction, support and digital rate and risk features.
SELECT unified_customer_id, tenure_risk_score, transaction_frequency, transaction_trend_ratio,
       days_since_last_transaction, inactivity_risk_score, complaint_rate, has_open_complaint,
       has_high_priority_complaint, avg_resolution_days, is_digitally_active,
       app_usage_frequency, days_since_last_engagement, has_rm_attention
FROM customer_features
