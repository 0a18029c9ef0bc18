-- Summary statistics of every numeric feature column.
WITH long AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (unified_customer_id, erp_customer_id, email))::DOUBLE
             FROM customer_features)
    ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long WHERE NOT isnan(value) GROUP BY column_name
