-- Thirty equal-width bins per monitored feature, empty bins included.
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
), r AS (
    SELECT feature, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 30 AS w
    FROM long GROUP BY feature
), b AS (
    SELECT l.feature,
           CASE WHEN r.hi = r.lo THEN 0
                ELSE least(29, CAST(floor((l.value - r.lo) / r.w) AS INTEGER)) END AS bin
    FROM long l JOIN r USING (feature)
), grid AS (
    SELECT feature, lo, w, CAST(unnest(generate_series(0, 29)) AS INTEGER) AS bin FROM r
)
SELECT g.feature, g.bin, g.lo + g.bin * g.w AS bin_start, g.lo + (g.bin + 1) * g.w AS bin_end,
       count(b.bin) AS count
FROM grid g LEFT JOIN b ON b.feature = g.feature AND b.bin = g.bin
GROUP BY g.feature, g.bin, g.lo, g.w
