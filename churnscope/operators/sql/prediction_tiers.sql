-- Predictions with the rule tier and the simplified (three-level) ML tier.
SELECT *,
       CASE WHEN rule_based_risk_score >= 60 THEN 'High'
            WHEN rule_based_risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS rule_risk_tier,
       CASE WHEN ml_risk_tier IN ('Critical', 'High') THEN 'High'
            WHEN ml_risk_tier = 'Medium' THEN 'Medium' ELSE 'Low' END AS ml_simplified_tier
FROM proxy_predictions
