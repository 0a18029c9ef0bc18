-- Customers, mean risk and value per transaction-recency band.
SELECT CASE WHEN days_since_last_transaction <= 7 THEN 'Active (< 7 days)'
            WHEN days_since_last_transaction <= 30 THEN 'Recent (7-30 days)'
            WHEN days_since_last_transaction <= 60 THEN 'Cooling (30-60 days)'
            WHEN days_since_last_transaction <= 90 THEN 'At Risk (60-90 days)'
            ELSE 'Inactive (90+ days)' END AS activity_status,
       CAST(CASE WHEN days_since_last_transaction <= 7 THEN 1
                 WHEN days_since_last_transaction <= 30 THEN 2
                 WHEN days_since_last_transaction <= 60 THEN 3
                 WHEN days_since_last_transaction <= 90 THEN 4 ELSE 5 END AS INTEGER) AS band_rank,
       count(*) AS customer_count, round(avg(churn_risk_score), 1) AS avg_risk_score,
       CAST(sum(CAST(total_transaction_amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_value
FROM customer_features GROUP BY ALL
