-- Current risk-segment counts, dated by the run day.
SELECT 'Current' AS period, current_date AS snapshot_date, dimension_value AS risk_segment,
       customer_count, round(avg_risk_score, 1) AS avg_risk_score,
       CAST(CASE dimension_value WHEN 'High Risk' THEN 1 WHEN 'Medium Risk' THEN 2
            WHEN 'Low Risk' THEN 3 ELSE 4 END AS INTEGER) AS sort_order
FROM agg_churn_by_segment WHERE dimension = 'risk_segment'
