-- The fifteen feature columns most positively correlated with the churn label.
WITH base AS (
    SELECT l.churn_label::DOUBLE AS label,
           COLUMNS(f.* EXCLUDE (unified_customer_id, erp_customer_id, email))::DOUBLE
    FROM customer_features f JOIN churn_label l USING (unified_customer_id)
), long AS (
    UNPIVOT base ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE value
), r AS (
    SELECT feature,
           CASE WHEN count(*) >= 2 AND var_pop(value) > 1e-12 * greatest(1, avg(value * value))
                 AND var_pop(label) > 0 THEN corr(value, label) END AS correlation
    FROM long GROUP BY feature
)
SELECT CAST(row_number() OVER (ORDER BY correlation DESC, feature) AS INTEGER) AS rank,
       feature, correlation
FROM r WHERE correlation IS NOT NULL AND NOT isnan(correlation)
ORDER BY correlation DESC, feature
LIMIT 15
