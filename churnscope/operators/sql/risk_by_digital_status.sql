-- Risk by digital status.
SELECT dimension_value AS digital_status, customer_count,
       round(avg_risk_score, 1) AS avg_risk_score,
       round(avg_engagement_score, 1) AS avg_engagement_score, total_value, high_risk_count
FROM agg_churn_by_segment WHERE dimension = 'digital_status'
