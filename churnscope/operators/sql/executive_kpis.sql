-- The six executive measures as numbers in one row.
SELECT CAST(max(customer_count) FILTER (WHERE dimension = 'overall') AS BIGINT) AS total_customers,
       CAST(max(high_risk_count) FILTER (WHERE dimension = 'overall') AS BIGINT)
           AS high_risk_customers,
       CAST(max(medium_risk_count) FILTER (WHERE dimension = 'overall') AS BIGINT)
           AS medium_risk_customers,
       round(max(avg_risk_score) FILTER (WHERE dimension = 'overall'), 1) AS avg_risk_score,
       coalesce(CAST(sum(CAST(total_value AS DECIMAL(38, 10))) FILTER (WHERE dimension = 'risk_segment'
                AND dimension_value IN ('High Risk', 'Medium Risk')) AS DOUBLE), 0) AS at_risk_revenue,
       round(100.0 * coalesce(sum(customer_count) FILTER (WHERE dimension = 'digital_status'
                AND dimension_value = 'Digitally Active'), 0)
             / nullif(coalesce(sum(customer_count) FILTER (WHERE dimension = 'digital_status'), 0), 0),
             1) AS digital_adoption_pct
FROM agg_churn_by_segment
