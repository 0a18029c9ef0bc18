-- One risk-versus-engagement point per customer.
SELECT unified_customer_id, churn_risk_score, engagement_health_score,
       total_transaction_amount AS value,
       CASE WHEN churn_risk_score >= 60 THEN 'High Risk' WHEN churn_risk_score >= 40
            THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_category
FROM customer_features WHERE engagement_health_score IS NOT NULL
