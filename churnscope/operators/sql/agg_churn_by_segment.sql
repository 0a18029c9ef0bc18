-- Churn-risk summary per value of five dimensions plus an overall row.
WITH b AS (
    SELECT f.churn_risk_score, f.engagement_health_score, f.total_transaction_amount,
           c.territory, c.customer_group, c.tenure_segment,
           CASE WHEN c.is_digitally_active THEN 'Digitally Active' ELSE 'Not Active' END
               AS digital_status,
           CASE WHEN f.churn_risk_score >= 60 THEN 'High Risk'
                WHEN f.churn_risk_score >= 40 THEN 'Medium Risk'
                WHEN f.churn_risk_score >= 20 THEN 'Low Risk' ELSE 'Minimal Risk' END
               AS risk_segment
    FROM customer_features f JOIN customer_360 c USING (unified_customer_id)
), long AS (
    SELECT 'territory' AS dimension, territory AS dimension_value, * FROM b
    UNION ALL SELECT 'customer_group', customer_group, * FROM b
    UNION ALL SELECT 'tenure_segment', tenure_segment, * FROM b
    UNION ALL SELECT 'digital_status', digital_status, * FROM b
    UNION ALL SELECT 'risk_segment', risk_segment, * FROM b
    UNION ALL SELECT 'overall', 'All Customers', * FROM b
), agg AS (
    SELECT dimension, dimension_value, count(*) AS customer_count,
           avg(churn_risk_score) AS avg_risk_score,
           avg(engagement_health_score) AS avg_engagement_score,
           CAST(sum(CAST(total_transaction_amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_value,
           count_if(risk_segment = 'High Risk') AS high_risk_count,
           count_if(risk_segment = 'Medium Risk') AS medium_risk_count,
           count_if(risk_segment = 'Low Risk') AS low_risk_count
    FROM long GROUP BY dimension, dimension_value
)
SELECT * FROM agg
UNION ALL
SELECT 'overall', 'All Customers', 0, NULL, NULL, NULL, 0, 0, 0
WHERE NOT EXISTS (SELECT 1 FROM agg WHERE dimension = 'overall')
