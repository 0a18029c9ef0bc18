-- Fifty equal-width bins of churn probability, empty bins included.
WITH v AS (
    SELECT churn_probability AS value FROM proxy_predictions
    WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability)
), r AS (
    SELECT min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 50 AS w FROM v
), b AS (
    SELECT CASE WHEN r.hi = r.lo THEN 0
                ELSE least(49, CAST(floor((v.value - r.lo) / r.w) AS INTEGER)) END AS bin
    FROM v, r
), grid AS (
    SELECT lo, w, CAST(unnest(generate_series(0, 49)) AS INTEGER) AS bin FROM r
    WHERE lo IS NOT NULL
)
SELECT g.bin, g.lo + g.bin * g.w AS bin_start, g.lo + (g.bin + 1) * g.w AS bin_end,
       count(b.bin) AS count
FROM grid g LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, g.lo, g.w
