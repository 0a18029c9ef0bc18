-- Customers per rule risk-score band of width twenty.
SELECT CASE WHEN churn_risk_score >= 80 THEN '80-100 (Critical)'
            WHEN churn_risk_score >= 60 THEN '60-79 (High)'
            WHEN churn_risk_score >= 40 THEN '40-59 (Medium)'
            WHEN churn_risk_score >= 20 THEN '20-39 (Low)' ELSE '0-19 (Minimal)' END AS risk_band,
       CAST(CASE WHEN churn_risk_score >= 80 THEN 1 WHEN churn_risk_score >= 60 THEN 2
                 WHEN churn_risk_score >= 40 THEN 3 WHEN churn_risk_score >= 20 THEN 4 ELSE 5 END
            AS INTEGER) AS band_rank,
       count(*) AS customer_count
FROM customer_features GROUP BY ALL
