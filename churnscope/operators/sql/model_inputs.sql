-- The 35 model inputs per customer (uncapped), in vector order.
SELECT f.unified_customer_id, f.gender_encoded, f.customer_type_encoded, f.region_encoded,
       f.tenure_days, f.tenure_risk_score, f.total_transactions, f.transaction_frequency,
       f.transactions_last_30d, f.days_since_last_transaction, f.inactivity_risk_score,
       f.total_support_cases, f.complaint_rate, f.has_open_complaint,
       f.has_high_priority_complaint, f.avg_resolution_days, f.total_digital_sessions,
       f.app_usage_frequency, f.is_digitally_active, f.sessions_last_30d,
       f.days_since_last_engagement, f.has_rm_attention, f.engagement_health_score,
       f.churn_risk_score, i.inactivity_complaint_risk, i.tenure_engagement_ratio,
       i.digital_transaction_ratio, i.recent_activity_score, i.avg_sessions_per_month,
       i.avg_transactions_per_month, i.combined_risk, i.engagement_decline,
       i.transaction_decline, i.high_inactivity, i.complaint_severity, i.overall_risk_flag
FROM customer_features f JOIN interaction_features i USING (unified_customer_id)
