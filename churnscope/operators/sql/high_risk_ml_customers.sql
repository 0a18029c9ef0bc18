-- Medium tier and above with contact details, the tier action and a priority score.
SELECT p.unified_customer_id, p.erp_customer_id, p.email, c.customer_name, c.phone,
       c.territory, c.customer_group, p.churn_probability, p.ml_risk_tier,
       p.rule_based_risk_score, p.engagement_health_score,
       CASE p.ml_risk_tier
            WHEN 'Critical' THEN 'Immediate outreach required - assign senior RM'
            WHEN 'High' THEN 'Schedule retention call within 48 hours'
            WHEN 'Medium' THEN 'Include in proactive engagement campaign' END
           AS recommended_action,
       CAST(round(CAST(p.churn_probability AS DECIMAL(30, 15)) * 60
                  + least(CAST(40 AS DECIMAL(30, 10)),
                          CAST(coalesce(c.total_transaction_amount, 0) AS DECIMAL(30, 10))
                            / 10000), 1) AS DOUBLE) AS priority_score
FROM proxy_predictions p LEFT JOIN customer_360 c USING (unified_customer_id)
WHERE p.ml_risk_tier IN ('Critical', 'High', 'Medium')
