-- Customer dimension: ERP master per unified key, enriched on normalised email.
WITH erp AS (
    SELECT *, row_number() OVER (PARTITION BY unified_customer_id ORDER BY name) AS rn
    FROM (SELECT *, md5(coalesce(lower(trim(email_id)), name)) AS unified_customer_id
          FROM erp_customers)
), crm AS (
    SELECT lower(trim(email)) AS m, sf_contact_id, email, phone, lead_source,
           TRY_CAST(created_date AS TIMESTAMP) AS crm_created_at,
           coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS sf_name,
           row_number() OVER (PARTITION BY lower(trim(email)) ORDER BY sf_contact_id) AS rn
    FROM crm_contacts WHERE email IS NOT NULL
), app_raw AS (
    SELECT user_email, count(*) AS n,
           min(TRY_CAST(session_start AS TIMESTAMP)) AS first_s,
           max(TRY_CAST(session_end AS TIMESTAMP)) AS last_s
    FROM app_sessions WHERE user_email IS NOT NULL GROUP BY user_email
), app AS (
    SELECT *, lower(trim(user_email)) AS m,
           row_number() OVER (PARTITION BY lower(trim(user_email)) ORDER BY user_email) AS rn
    FROM app_raw
), notes_raw AS (
    SELECT customer_email, count(*) AS n, max(TRY_CAST(note_date AS DATE)) AS last_note
    FROM customer_notes WHERE customer_email IS NOT NULL GROUP BY customer_email
), notes AS (
    SELECT *, lower(trim(customer_email)) AS m,
           row_number() OVER (PARTITION BY lower(trim(customer_email)) ORDER BY customer_email) AS rn
    FROM notes_raw
)
SELECT e.unified_customer_id,
       e.name AS erp_customer_id,
       c.sf_contact_id,
       a.user_email AS app_customer_email,
       coalesce(e.customer_name, c.sf_name) AS customer_name,
       e.customer_name AS erp_name,
       c.sf_name,
       coalesce(e.email_id, c.email) AS email,
       coalesce(e.mobile_no, c.phone) AS phone,
       e.gender, e.customer_type, e.customer_group, e.territory, c.lead_source,
       CAST(coalesce(a.n, 0) AS BIGINT) AS total_app_sessions,
       a.first_s AS first_app_session,
       a.last_s AS last_app_session,
       coalesce(a.last_s >= TIMESTAMP '2025-10-14 00:00:00', false) AS is_digitally_active,
       CAST(coalesce(n.n, 0) AS BIGINT) AS note_count,
       n.last_note AS last_note_date,
       CAST(date_sub('day', coalesce(TRY_CAST(e.creation AS TIMESTAMP), c.crm_created_at),
                     TIMESTAMP '2026-01-12 00:00:00') AS BIGINT) AS tenure_days,
       'ERPNext' AS primary_source
FROM erp e
LEFT JOIN crm c ON c.rn = 1 AND c.m = lower(trim(e.email_id))
LEFT JOIN app a ON a.rn = 1 AND a.m = lower(trim(e.email_id))
LEFT JOIN notes n ON n.rn = 1 AND n.m = lower(trim(e.email_id))
WHERE e.rn = 1
