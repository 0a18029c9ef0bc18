-- Customers per (rule tier, simplified ML tier) pair.
SELECT rule_risk_tier, ml_simplified_tier, count(*) AS count
FROM prediction_tiers GROUP BY rule_risk_tier, ml_simplified_tier
