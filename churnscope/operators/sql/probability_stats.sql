-- Count, mean, sample deviation, range and exact percentiles of churn probability.
SELECT count(*) AS count, avg(churn_probability) AS mean,
       stddev_samp(churn_probability) AS std,
       min(churn_probability) AS min, max(churn_probability) AS max,
       quantile_cont(churn_probability, 0.25) AS p25,
       quantile_cont(churn_probability, 0.5) AS p50,
       quantile_cont(churn_probability, 0.75) AS p75,
       quantile_cont(churn_probability, 0.9) AS p90,
       quantile_cont(churn_probability, 0.95) AS p95
FROM proxy_predictions
WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability)
