-- The ten lowest customer keys whose rule tier and ML tier differ.
SELECT unified_customer_id, churn_probability, rule_based_risk_score, ml_risk_tier,
       rule_risk_tier, engagement_health_score
FROM prediction_tiers WHERE rule_risk_tier <> ml_simplified_tier
ORDER BY unified_customer_id LIMIT 10
