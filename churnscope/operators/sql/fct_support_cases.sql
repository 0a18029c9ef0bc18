-- Every case with its unified customer (winning contact), score and resolution days.
WITH c AS (
    SELECT *, TRY_CAST(created_date AS TIMESTAMP) AS created_at,
           TRY_CAST(closed_date AS TIMESTAMP) AS closed_at
    FROM crm_cases
)
SELECT md5(c.sf_case_id) AS case_key, d.unified_customer_id, c.sf_contact_id,
       c.sf_case_id AS case_id, c.subject AS case_subject, c.description AS case_description,
       c.type AS case_type, c.origin AS case_origin, c.status AS case_status,
       c.priority AS case_priority, c.closed_at IS NOT NULL AS is_closed,
       CAST(CASE c.priority WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END
            AS INTEGER) AS priority_score,
       c.closed_at,
       CAST(CASE WHEN c.closed_at IS NOT NULL THEN date_sub('day', c.created_at, c.closed_at) END
            AS BIGINT) AS resolution_days,
       c.created_at, CAST(c.created_at AS DATE) AS case_date,
       CAST(year(c.created_at) AS INTEGER) AS case_year,
       CAST(month(c.created_at) AS INTEGER) AS case_month
FROM c
LEFT JOIN dim_customer_unified d ON d.sf_contact_id = c.sf_contact_id
