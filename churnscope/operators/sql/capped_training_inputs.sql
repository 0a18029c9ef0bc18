-- Model inputs capped at the all-customer IQR fences (nulls stay null, then 0).
WITH lc AS (
    SELECT max(lower_cap) FILTER (WHERE feature = 'tenure_days') AS tenure_days,
           max(lower_cap) FILTER (WHERE feature = 'total_transactions') AS total_transactions,
           max(lower_cap) FILTER (WHERE feature = 'days_since_last_transaction') AS days_since_last_transaction,
           max(lower_cap) FILTER (WHERE feature = 'total_support_cases') AS total_support_cases,
           max(lower_cap) FILTER (WHERE feature = 'total_digital_sessions') AS total_digital_sessions,
           max(lower_cap) FILTER (WHERE feature = 'avg_resolution_days') AS avg_resolution_days,
           max(lower_cap) FILTER (WHERE feature = 'tenure_engagement_ratio') AS tenure_engagement_ratio,
           max(lower_cap) FILTER (WHERE feature = 'digital_transaction_ratio') AS digital_transaction_ratio
    FROM cap_outliers
), uc AS (
    SELECT max(upper_cap) FILTER (WHERE feature = 'tenure_days') AS tenure_days,
           max(upper_cap) FILTER (WHERE feature = 'total_transactions') AS total_transactions,
           max(upper_cap) FILTER (WHERE feature = 'days_since_last_transaction') AS days_since_last_transaction,
           max(upper_cap) FILTER (WHERE feature = 'total_support_cases') AS total_support_cases,
           max(upper_cap) FILTER (WHERE feature = 'total_digital_sessions') AS total_digital_sessions,
           max(upper_cap) FILTER (WHERE feature = 'avg_resolution_days') AS avg_resolution_days,
           max(upper_cap) FILTER (WHERE feature = 'tenure_engagement_ratio') AS tenure_engagement_ratio,
           max(upper_cap) FILTER (WHERE feature = 'digital_transaction_ratio') AS digital_transaction_ratio
    FROM cap_outliers
)
SELECT m.unified_customer_id, s.churn_label, s.split,
       list_transform([m.gender_encoded, m.customer_type_encoded, m.region_encoded,
           CASE WHEN m.tenure_days IS NOT NULL THEN least(greatest(m.tenure_days, lc.tenure_days), uc.tenure_days) END,
           m.tenure_risk_score,
           CASE WHEN m.total_transactions IS NOT NULL THEN least(greatest(m.total_transactions, lc.total_transactions), uc.total_transactions) END,
           m.transaction_frequency, m.transactions_last_30d,
           CASE WHEN m.days_since_last_transaction IS NOT NULL THEN least(greatest(m.days_since_last_transaction, lc.days_since_last_transaction), uc.days_since_last_transaction) END,
           m.inactivity_risk_score,
           CASE WHEN m.total_support_cases IS NOT NULL THEN least(greatest(m.total_support_cases, lc.total_support_cases), uc.total_support_cases) END,
           m.complaint_rate, m.has_open_complaint, m.has_high_priority_complaint,
           CASE WHEN m.avg_resolution_days IS NOT NULL THEN least(greatest(m.avg_resolution_days, lc.avg_resolution_days), uc.avg_resolution_days) END,
           CASE WHEN m.total_digital_sessions IS NOT NULL THEN least(greatest(m.total_digital_sessions, lc.total_digital_sessions), uc.total_digital_sessions) END,
           m.app_usage_frequency, m.is_digitally_active, m.sessions_last_30d,
           m.days_since_last_engagement, m.has_rm_attention, m.engagement_health_score,
           m.churn_risk_score, m.inactivity_complaint_risk,
           CASE WHEN m.tenure_engagement_ratio IS NOT NULL THEN least(greatest(m.tenure_engagement_ratio, lc.tenure_engagement_ratio), uc.tenure_engagement_ratio) END,
           CASE WHEN m.digital_transaction_ratio IS NOT NULL THEN least(greatest(m.digital_transaction_ratio, lc.digital_transaction_ratio), uc.digital_transaction_ratio) END,
           m.recent_activity_score, m.avg_sessions_per_month, m.avg_transactions_per_month,
           m.combined_risk, m.engagement_decline, m.transaction_decline, m.high_inactivity,
           m.complaint_severity, m.overall_risk_flag]::DOUBLE[],
           lambda x: CASE WHEN x IS NULL OR isnan(x) OR isinf(x) THEN 0.0 ELSE x END) AS features
FROM model_inputs m JOIN stratified_split s USING (unified_customer_id), lc, uc
