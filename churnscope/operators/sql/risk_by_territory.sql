-- Risk by territory.
SELECT dimension_value AS territory, customer_count, round(avg_risk_score, 1) AS avg_risk_score,
       high_risk_count, round(100.0 * high_risk_count / nullif(customer_count, 0), 1) AS high_risk_pct
FROM agg_churn_by_segment WHERE dimension = 'territory'
