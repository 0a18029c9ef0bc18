-- One monitoring snapshot of the scored customers, dated 2026-01-12.
WITH s AS (
    SELECT count(*) AS total_customers_scored,
           coalesce(avg(churn_probability), 0) AS mean_churn_probability,
           coalesce(stddev_samp(churn_probability), 0) AS std_churn_probability,
           coalesce(quantile_cont(churn_probability, 0.5), 0) AS median_churn_probability,
           coalesce(quantile_cont(churn_probability, 0.9), 0) AS p90_churn_probability,
           count(*) FILTER (WHERE ml_risk_tier = 'Critical') AS critical_risk_count,
           count(*) FILTER (WHERE ml_risk_tier = 'High') AS high_risk_count,
           count(*) FILTER (WHERE ml_risk_tier = 'Medium') AS medium_risk_count,
           count(*) FILTER (WHERE ml_risk_tier = 'Low') AS low_risk_count,
           coalesce(count(*) FILTER (WHERE rule_risk_tier = ml_simplified_tier)::DOUBLE
                      / nullif(count(*), 0), 0) AS ml_rule_agreement_rate
    FROM prediction_tiers
)
SELECT '2026-01-12' AS report_date, *,
       critical_risk_count::DOUBLE / nullif(total_customers_scored, 0) AS critical_pct,
       high_risk_count::DOUBLE / nullif(total_customers_scored, 0) AS high_pct,
       (critical_risk_count + high_risk_count + medium_risk_count)::DOUBLE
         / nullif(total_customers_scored, 0) AS at_risk_pct
FROM s
