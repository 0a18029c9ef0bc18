-- Least-squares line of churn probability on the rule risk score.
WITH b AS (
    SELECT rule_based_risk_score::DOUBLE AS x, churn_probability AS y FROM proxy_predictions
    WHERE rule_based_risk_score IS NOT NULL AND churn_probability IS NOT NULL
)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM b
