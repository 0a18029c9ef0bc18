-- Per ML tier: count, probability mean and range, mean rule score and health.
SELECT ml_risk_tier, count(*) AS count,
       round(avg(churn_probability), 4) AS avg_prob,
       round(min(churn_probability), 4) AS min_prob,
       round(max(churn_probability), 4) AS max_prob,
       round(avg(rule_based_risk_score), 1) AS avg_rule_score,
       round(avg(engagement_health_score), 1) AS avg_engagement,
       CAST(CASE ml_risk_tier WHEN 'Critical' THEN 1 WHEN 'High' THEN 2
                              WHEN 'Medium' THEN 3 ELSE 4 END AS INTEGER) AS sort_order
FROM proxy_predictions GROUP BY ml_risk_tier
