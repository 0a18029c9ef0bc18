-- The twenty highest-priority worklist customers with a complaint factor.
SELECT CAST(row_number() OVER (ORDER BY priority_score DESC, unified_customer_id) AS INTEGER) AS rank,
       unified_customer_id, customer_name, email, territory, risk_category, churn_risk_score,
       lifetime_value, risk_factors
FROM high_risk_customers
WHERE risk_factors LIKE '%complaint%'
ORDER BY priority_score DESC, unified_customer_id
LIMIT 20
