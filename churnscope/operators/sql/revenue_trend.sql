-- Revenue momentum: active months, last 90 days versus days 91-180.
WITH r AS (
    SELECT unified_customer_id,
           count(DISTINCT date_trunc('month', transaction_date)) AS active_months,
           CAST(sum(CAST(transaction_amount AS DECIMAL(38, 10)))
                FILTER (WHERE transaction_date >= DATE '2025-10-14') AS DOUBLE) AS revenue_last_90d,
           CAST(sum(CAST(transaction_amount AS DECIMAL(38, 10)))
                FILTER (WHERE transaction_date BETWEEN DATE '2025-07-16' AND DATE '2025-10-13')
                AS DOUBLE) AS revenue_prior_90d
    FROM fct_transactions WHERE unified_customer_id IS NOT NULL GROUP BY unified_customer_id
)
SELECT unified_customer_id, active_months, revenue_last_90d, revenue_prior_90d,
       CASE WHEN revenue_prior_90d > 0
            THEN (revenue_last_90d - revenue_prior_90d) / revenue_prior_90d ELSE 0 END
           AS revenue_change
FROM r
