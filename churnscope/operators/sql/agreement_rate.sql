-- Share of customers whose rule tier equals their simplified ML tier.
SELECT count(*) AS total,
       count(*) FILTER (WHERE rule_risk_tier = ml_simplified_tier) AS agreement_count,
       count(*) FILTER (WHERE rule_risk_tier = ml_simplified_tier)::DOUBLE / nullif(count(*), 0)
           AS agreement_rate,
       count(*) - count(*) FILTER (WHERE rule_risk_tier = ml_simplified_tier)
           AS disagreement_count
FROM prediction_tiers
