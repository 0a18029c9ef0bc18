-- Rule-based churn risk, 5..100.
SELECT unified_customer_id, churn_risk_score FROM customer_features
