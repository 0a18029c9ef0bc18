-- One feature row per customer.  Rule scores read the raw profile columns
-- (null recency, boolean activity); published features carry 999 and 0/1.
-- Ratios round half up through integer arithmetic: months10 = tenure_months x 10.
WITH c AS (
    SELECT *, CAST(round(tenure_days / 3.0) AS BIGINT) AS m10 FROM customer_360
)
SELECT unified_customer_id, erp_customer_id, email,
       CAST(CASE lower(gender) WHEN 'male' THEN 1 WHEN 'female' THEN 2 ELSE 0 END AS INTEGER)
           AS gender_encoded,
       CAST(CASE lower(customer_type) WHEN 'individual' THEN 1 WHEN 'company' THEN 2 ELSE 0 END
            AS INTEGER) AS customer_type_encoded,
       CAST(CASE WHEN territory IN ('UAE', 'Saudi Arabia', 'Kuwait') THEN 1
                 WHEN territory IN ('USA', 'UK', 'Canada') THEN 2
                 WHEN territory IN ('India', 'Pakistan') THEN 3 ELSE 0 END AS INTEGER)
           AS region_encoded,
       tenure_days, tenure_months,
       CAST(CASE WHEN tenure_days <= 90 THEN 4 WHEN tenure_days <= 180 THEN 3
                 WHEN tenure_days <= 365 THEN 2 ELSE 1 END AS INTEGER) AS tenure_risk_score,
       total_transactions, total_transaction_amount, avg_transaction_amount,
       CASE WHEN m10 > 0 THEN floor((2000.0 * total_transactions + m10) / (2.0 * m10)) / 100
            ELSE 0 END AS transaction_frequency,
       transactions_last_30d, amount_last_30d,
       CASE WHEN total_transactions > 0
            THEN floor((200.0 * transactions_last_30d * 12 * m10 + 10 * total_transactions)
                       / (20.0 * total_transactions)) / 100
            ELSE 0 END AS transaction_trend_ratio,
       CAST(coalesce(days_since_last_transaction, 999) AS BIGINT) AS days_since_last_transaction,
       CAST(CASE WHEN days_since_last_transaction IS NULL THEN 5
                 WHEN days_since_last_transaction > 90 THEN 4
                 WHEN days_since_last_transaction > 60 THEN 3
                 WHEN days_since_last_transaction > 30 THEN 2 ELSE 1 END AS INTEGER)
           AS inactivity_risk_score,
       total_support_cases, open_support_cases, high_priority_cases, avg_case_priority,
       CASE WHEN m10 > 0 THEN floor((2000.0 * total_support_cases + m10) / (2.0 * m10)) / 100
            ELSE 0 END AS complaint_rate,
       CAST(CASE WHEN open_support_cases > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_open_complaint,
       CAST(CASE WHEN high_priority_cases > 0 THEN 1 ELSE 0 END AS INTEGER)
           AS has_high_priority_complaint,
       coalesce(avg_resolution_days, 0) AS avg_resolution_days,
       total_digital_sessions, total_digital_events, avg_engagement_score, engagement_days,
       CAST(CASE WHEN is_digitally_active THEN 1 ELSE 0 END AS INTEGER) AS is_digitally_active,
       CASE WHEN m10 > 0 THEN floor((2000.0 * total_digital_sessions + m10) / (2.0 * m10)) / 100
            ELSE 0 END AS app_usage_frequency,
       sessions_last_30d, events_last_30d,
       CAST(coalesce(days_since_last_engagement, 999) AS BIGINT) AS days_since_last_engagement,
       rm_note_count,
       CAST(CASE WHEN rm_note_count > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_rm_attention,
       CAST(greatest(0, least(100,
            least(20, 4 * total_transactions) + least(30, 3 * total_digital_sessions)
            + CASE WHEN transactions_last_30d > 0 THEN 25 ELSE 0 END
            + CASE WHEN sessions_last_30d > 0 THEN 25 ELSE 0 END)) AS INTEGER)
           AS engagement_health_score,
       CAST((CASE WHEN tenure_days <= 90 THEN 25 WHEN tenure_days <= 180 THEN 15
                  WHEN tenure_days <= 365 THEN 10 ELSE 5 END)
            + (CASE WHEN days_since_last_transaction IS NULL THEN 30
                    WHEN days_since_last_transaction > 90 THEN 25
                    WHEN days_since_last_transaction > 60 THEN 15
                    WHEN days_since_last_transaction > 30 THEN 10 ELSE 0 END)
            + (CASE WHEN open_support_cases > 0 THEN 25 WHEN high_priority_cases > 0 THEN 15
                    WHEN total_support_cases > 3 THEN 10 ELSE 0 END)
            + (CASE WHEN NOT is_digitally_active AND total_digital_sessions > 0 THEN 20
                    WHEN total_digital_sessions = 0 THEN 10 ELSE 0 END) AS INTEGER)
           AS churn_risk_score
FROM c
