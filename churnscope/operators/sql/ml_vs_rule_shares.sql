-- Within each ML tier, percent of customers the rule score rates high, medium and low.
SELECT ml_risk_tier,
       round(100.0 * count(*) FILTER (WHERE rule_based_risk_score >= 60) / count(*), 1)
           AS pct_rule_high_risk,
       round(100.0 * count(*) FILTER (WHERE rule_based_risk_score >= 40
                                        AND rule_based_risk_score < 60) / count(*), 1)
           AS pct_rule_medium_risk,
       round(100.0 * count(*) FILTER (WHERE rule_based_risk_score < 40) / count(*), 1)
           AS pct_rule_low_risk,
       count(*) AS total_customers
FROM proxy_predictions GROUP BY ml_risk_tier
