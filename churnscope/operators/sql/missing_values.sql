-- Null count and share per profile column that has nulls.
WITH long AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_360)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count_if(v IS NULL) AS null_count,
       100.0 * count_if(v IS NULL) / count(*) AS null_pct
FROM long GROUP BY column_name HAVING count_if(v IS NULL) > 0
