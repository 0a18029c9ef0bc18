-- Share of customers at or below each distinct churn probability.
WITH c AS (
    SELECT churn_probability, count(*) AS rows_at_value FROM proxy_predictions
    WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability)
    GROUP BY churn_probability
)
SELECT churn_probability, rows_at_value,
       CAST(sum(rows_at_value) OVER (ORDER BY churn_probability) AS BIGINT) AS cumulative_rows,
       sum(rows_at_value) OVER (ORDER BY churn_probability)::DOUBLE
         / sum(rows_at_value) OVER () AS cumulative_share
FROM c
