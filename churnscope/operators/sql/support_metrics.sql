-- Support-case metrics per resolved customer.
SELECT unified_customer_id,
       count(*) AS total_cases,
       count_if(NOT is_closed) AS open_cases,
       count_if(case_priority = 'High') AS high_priority_cases,
       CAST(sum(priority_score) AS BIGINT) AS total_priority_score,
       avg(priority_score) AS avg_priority_score,
       avg(resolution_days) AS avg_resolution_days,
       min(created_at) AS first_case_date,
       max(created_at) AS last_case_date
FROM fct_support_cases
WHERE unified_customer_id IS NOT NULL
GROUP BY unified_customer_id
