-- Twelve derived interaction and decline features.
SELECT unified_customer_id,
       CAST(inactivity_risk_score * has_open_complaint AS INTEGER) AS inactivity_complaint_risk,
       tenure_days / (engagement_health_score + 1.0) AS tenure_engagement_ratio,
       total_digital_sessions / (total_transactions + 1.0) AS digital_transaction_ratio,
       CAST(2 * transactions_last_30d + sessions_last_30d AS BIGINT) AS recent_activity_score,
       total_digital_sessions / (tenure_days / 30.0 + 1) AS avg_sessions_per_month,
       total_transactions / (tenure_days / 30.0 + 1) AS avg_transactions_per_month,
       CAST(tenure_risk_score + inactivity_risk_score + 30 * has_open_complaint
            + 20 * has_high_priority_complaint AS INTEGER) AS combined_risk,
       CAST(CASE WHEN total_digital_sessions > 5 AND sessions_last_30d = 0 THEN 1 ELSE 0 END
            AS INTEGER) AS engagement_decline,
       CAST(CASE WHEN total_transactions > 3 AND transactions_last_30d = 0 THEN 1 ELSE 0 END
            AS INTEGER) AS transaction_decline,
       CAST(CASE WHEN days_since_last_transaction > 60 THEN 1 ELSE 0 END AS INTEGER)
           AS high_inactivity,
       CAST(total_support_cases + 5 * has_open_complaint + 10 * has_high_priority_complaint
            AS BIGINT) AS complaint_severity,
       CAST(CASE WHEN churn_risk_score > 60 OR engagement_health_score < 40
                   OR days_since_last_transaction > 60 THEN 1 ELSE 0 END AS INTEGER)
           AS overall_risk_flag
FROM customer_features
