-- One prediction per customer with the proxy label's pre-noise probability as score.
SELECT f.unified_customer_id, f.erp_customer_id, f.email,
       CAST(l.base_probability AS DOUBLE) AS churn_probability,
       CASE WHEN l.base_probability >= 0.7 THEN 'Critical'
            WHEN l.base_probability >= 0.5 THEN 'High'
            WHEN l.base_probability >= 0.3 THEN 'Medium' ELSE 'Low' END AS ml_risk_tier,
       CAST(f.churn_risk_score AS INTEGER) AS rule_based_risk_score,
       CAST(f.engagement_health_score AS INTEGER) AS engagement_health_score
FROM customer_features f JOIN churn_label l USING (unified_customer_id)
