-- Portfolio measures per territory plus a total row.
WITH j AS (
    SELECT f.churn_risk_score AS s, f.total_transaction_amount AS v, c.territory,
           c.is_digitally_active AS active
    FROM customer_features f JOIN customer_360 c USING (unified_customer_id)
)
SELECT territory, false AS is_total, count(*) AS customers, count_if(s >= 60) AS high_risk_count,
       count_if(s >= 40) AS at_risk_count, coalesce(CAST(sum(CAST(v AS DECIMAL(38, 10))) FILTER (WHERE s >= 40) AS DOUBLE), 0) AS value_at_risk,
       avg(s) AS avg_risk_score, 100.0 * count_if(active) / nullif(count(*), 0) AS digital_adoption_pct
FROM j GROUP BY territory
UNION ALL
SELECT NULL, true, count(*), count_if(s >= 60), count_if(s >= 40),
       coalesce(CAST(sum(CAST(v AS DECIMAL(38, 10))) FILTER (WHERE s >= 40) AS DOUBLE), 0), avg(s),
       100.0 * count_if(active) / nullif(count(*), 0)
FROM j
