-- Quartiles, whiskers and outliers of eight risk features per churn label.
WITH long AS (
    UNPIVOT (SELECT l.churn_label AS label, f.tenure_days::DOUBLE AS tenure_days,
                    f.total_transactions::DOUBLE AS total_transactions,
                    f.days_since_last_transaction::DOUBLE AS days_since_last_transaction,
                    f.total_support_cases::DOUBLE AS total_support_cases,
                    f.total_digital_sessions::DOUBLE AS total_digital_sessions,
                    f.engagement_health_score::DOUBLE AS engagement_health_score,
                    f.churn_risk_score::DOUBLE AS churn_risk_score,
                    f.avg_resolution_days::DOUBLE AS avg_resolution_days
             FROM customer_features f JOIN churn_label l USING (unified_customer_id))
    ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE value
), q AS (
    SELECT feature, label, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM long GROUP BY feature, label
)
SELECT q.feature, CAST(q.label AS INTEGER) AS label, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(l.value) FILTER (WHERE l.value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1)
                                              AND q.q3 + 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(l.value) FILTER (WHERE l.value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1)
                                              AND q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count_if(NOT l.value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))
           AS outliers
FROM q JOIN long l USING (feature, label)
GROUP BY q.feature, q.label, q.q1, q.median, q.q3
