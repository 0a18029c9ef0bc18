-- Mean, deviation, range and median of seven monitored features.
WITH long AS (
    UNPIVOT (SELECT tenure_days::DOUBLE AS tenure_days,
                    total_transactions::DOUBLE AS total_transactions,
                    days_since_last_transaction::DOUBLE AS days_since_last_transaction,
                    total_support_cases::DOUBLE AS total_support_cases,
                    total_digital_sessions::DOUBLE AS total_digital_sessions,
                    churn_risk_score::DOUBLE AS churn_risk_score,
                    engagement_health_score::DOUBLE AS engagement_health_score
             FROM customer_features)
    ON COLUMNS(*) INTO NAME feature VALUE value
)
SELECT feature, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       max(value) AS max, quantile_cont(value, 0.5) AS median
FROM long GROUP BY feature
