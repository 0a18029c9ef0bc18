-- Customers per rule risk segment, share of all, value and mean score.
SELECT dimension_value AS risk_segment, customer_count,
       round(100.0 * customer_count / sum(customer_count) OVER (), 1) AS percentage,
       total_value AS segment_value, round(avg_risk_score, 1) AS avg_score,
       CAST(CASE dimension_value WHEN 'High Risk' THEN 1 WHEN 'Medium Risk' THEN 2
            WHEN 'Low Risk' THEN 3 WHEN 'Minimal Risk' THEN 4 END AS INTEGER) AS sort_order
FROM agg_churn_by_segment WHERE dimension = 'risk_segment'
