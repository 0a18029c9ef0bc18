-- Rows and share per exact value of the profile's categorical columns.
WITH long AS (
    SELECT * FROM (SELECT tenure_segment, territory, customer_group, lead_source, primary_source
                   FROM customer_360)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, value, count(*) AS rows,
       count(*) / (SELECT count(*) FROM customer_360) AS share
FROM long GROUP BY column_name, value
