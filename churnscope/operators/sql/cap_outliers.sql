-- IQR caps of eight skewed features over all customers, with clip counts.
WITH long AS (
    UNPIVOT (SELECT tenure_days::DOUBLE AS tenure_days,
                    total_transactions::DOUBLE AS total_transactions,
                    days_since_last_transaction::DOUBLE AS days_since_last_transaction,
                    total_support_cases::DOUBLE AS total_support_cases,
                    total_digital_sessions::DOUBLE AS total_digital_sessions,
                    avg_resolution_days::DOUBLE AS avg_resolution_days,
                    tenure_engagement_ratio, digital_transaction_ratio FROM model_inputs)
    ON COLUMNS(*) INTO NAME feature VALUE value
), q AS (
    SELECT feature, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75
    FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY feature
), caps AS (
    SELECT feature, p25, p75, p25 - 1.5 * (p75 - p25) AS lower_cap,
           p75 + 1.5 * (p75 - p25) AS upper_cap FROM q
)
SELECT c.feature, c.p25, c.p75, c.lower_cap, c.upper_cap,
       count_if(l.value < c.lower_cap) AS clipped_low,
       count_if(l.value > c.upper_cap) AS clipped_high
FROM caps c JOIN long l USING (feature)
GROUP BY ALL
