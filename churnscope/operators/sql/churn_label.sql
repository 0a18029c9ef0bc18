-- Proxy churn label (seed 42, 'train' variant) from risk points in hundredths.
WITH p AS (
    SELECT unified_customer_id,
           (CASE WHEN days_since_last_transaction > 90 THEN 40
                 WHEN days_since_last_transaction > 60 THEN 25
                 WHEN days_since_last_transaction > 30 THEN 12 ELSE 0 END)
         + (CASE WHEN has_open_complaint = 1 THEN 30 ELSE 0 END)
         + (CASE WHEN has_high_priority_complaint = 1 THEN 20 ELSE 0 END)
         + (CASE WHEN total_support_cases > 3 THEN 12 ELSE 0 END)
         + (CASE WHEN is_digitally_active = 0 AND total_digital_sessions > 0 THEN 25 ELSE 0 END)
         + (CASE WHEN sessions_last_30d = 0 AND total_digital_sessions > 5 THEN 18 ELSE 0 END)
         + (CASE WHEN engagement_health_score < 30 THEN 20
                 WHEN engagement_health_score < 50 THEN 10 ELSE 0 END)
         + (CASE WHEN tenure_days < 90 THEN 12 ELSE 0 END)
         + (CASE WHEN transactions_last_30d = 0 AND total_transactions > 0 THEN 18 ELSE 0 END)
         + (CASE WHEN churn_risk_score > 70 THEN 15 ELSE 0 END) AS points,
           CAST(('0x' || substr(md5('42:noise:' || unified_customer_id), 1, 8)) AS UBIGINT)
               / 4294967296.0 AS u_noise,
           CAST(('0x' || substr(md5('42:draw:' || unified_customer_id), 1, 8)) AS UBIGINT)
               / 4294967296.0 AS u_draw
    FROM customer_features
), b AS (
    SELECT *, least(95, points) / 100.0 AS base_probability FROM p
), f AS (
    SELECT *, greatest(0.0, least(1.0, base_probability + 0.16 * u_noise - 0.08))
               AS final_probability FROM b
)
SELECT unified_customer_id, base_probability, final_probability,
       CAST(CASE WHEN u_draw < final_probability THEN 1 ELSE 0 END AS INTEGER) AS churn_label
FROM f
