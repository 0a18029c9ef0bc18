-- Territories full-joined to branch regions on the lower-cased name.
WITH regions AS (
    SELECT region, count(*) AS branch_count, CAST(sum(staff_count) AS BIGINT) AS total_staff,
           min(TRY_CAST(opened_date AS DATE)) AS first_branch_opened,
           avg(performance_rating) AS avg_branch_rating
    FROM branches GROUP BY region
)
SELECT md5(coalesce(t.name, r.region, 'UNKNOWN')) AS geography_key,
       t.name AS territory_code, t.name AS territory_name, t.parent_territory, r.region,
       coalesce(t.name, r.region) AS display_name,
       CAST(r.branch_count AS BIGINT) AS branch_count, r.total_staff, r.first_branch_opened,
       r.avg_branch_rating
FROM erp_territories t
FULL OUTER JOIN regions r ON lower(t.name) = lower(r.region)
