-- Per ML risk tier: customers, mean probability, mean rule score and mean health.
SELECT ml_risk_tier, count(*) AS customer_count,
       round(avg(churn_probability), 3) AS avg_churn_prob,
       round(avg(rule_based_risk_score), 1) AS avg_rule_risk,
       round(avg(engagement_health_score), 1) AS avg_engagement,
       CAST(CASE ml_risk_tier WHEN 'Critical' THEN 1 WHEN 'High' THEN 2
                              WHEN 'Medium' THEN 3 ELSE 4 END AS INTEGER) AS sort_order
FROM proxy_predictions GROUP BY ml_risk_tier
