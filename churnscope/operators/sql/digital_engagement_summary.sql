-- Customers with and without an app session in the last 30 days.
SELECT 'Digital Active' AS segment, count_if(sessions_last_30d > 0) AS customers,
       round(avg(churn_risk_score) FILTER (WHERE sessions_last_30d > 0), 1) AS avg_risk_score,
       round(avg(engagement_health_score) FILTER (WHERE sessions_last_30d > 0), 1)
           AS avg_engagement_score,
       CAST(coalesce(sum(sessions_last_30d) FILTER (WHERE sessions_last_30d > 0), 0) AS BIGINT)
           AS total_sessions_30d,
       round(avg(sessions_last_30d) FILTER (WHERE sessions_last_30d > 0), 1)
           AS avg_sessions_per_customer
FROM customer_features
UNION ALL
SELECT 'Not Digital Active', count_if(coalesce(sessions_last_30d, 0) = 0),
       round(avg(churn_risk_score) FILTER (WHERE coalesce(sessions_last_30d, 0) = 0), 1),
       round(avg(engagement_health_score) FILTER (WHERE coalesce(sessions_last_30d, 0) = 0), 1),
       0, 0.0
FROM customer_features
