-- Pearson correlation for every ordered pair of numeric feature columns.
WITH base AS (
    SELECT row_number() OVER () AS rid,
           COLUMNS(* EXCLUDE (unified_customer_id, erp_customer_id, email))::DOUBLE
    FROM customer_features
), long AS (
    UNPIVOT base ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE value
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM long a JOIN long b USING (rid)
), names AS (
    SELECT DISTINCT feature FROM long
), r AS (
    SELECT feature_a, feature_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND var_pop(x) > 1e-12 * greatest(1, avg(x * x))
                 AND var_pop(y) > 1e-12 * greatest(1, avg(y * y)) THEN corr(x, y) END AS c
    FROM pairs GROUP BY feature_a, feature_b
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN isnan(r.c) THEN NULL ELSE r.c END AS correlation,
       coalesce(r.n, 0) AS n
FROM names a CROSS JOIN names b
LEFT JOIN r ON r.feature_a = a.feature AND r.feature_b = b.feature
