-- Rule tier x ML tier agreement counts, all nine cells, zero-filled.
SELECT r.rule_risk_tier,
       count(*) FILTER (WHERE t.ml_simplified_tier = 'High') AS ml_high,
       count(*) FILTER (WHERE t.ml_simplified_tier = 'Medium') AS ml_medium,
       count(*) FILTER (WHERE t.ml_simplified_tier = 'Low') AS ml_low
FROM (VALUES ('High'), ('Medium'), ('Low')) r(rule_risk_tier)
LEFT JOIN prediction_tiers t USING (rule_risk_tier)
GROUP BY r.rule_risk_tier
