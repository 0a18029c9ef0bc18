-- Risk by tenure segment, New to Long-term.
SELECT dimension_value AS tenure_segment, customer_count,
       round(avg_risk_score, 1) AS avg_risk_score,
       round(avg_engagement_score, 1) AS avg_engagement_score, high_risk_count,
       CAST(CASE dimension_value WHEN 'New' THEN 1 WHEN 'Established' THEN 2 WHEN 'Loyal' THEN 3
            WHEN 'Long-term' THEN 4 END AS INTEGER) AS sort_order
FROM agg_churn_by_segment WHERE dimension = 'tenure_segment'
