-- Every source identity with its unified key and a surrogate key.
WITH ids AS (
    SELECT DISTINCT 'ERPNext' AS source_system, name AS source_id, customer_name AS source_name,
           md5(coalesce(lower(trim(email_id)), name)) AS unified_customer_id
    FROM erp_customers WHERE name IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'Salesforce', sf_contact_id,
           coalesce(first_name, '') || ' ' || coalesce(last_name, ''),
           md5(coalesce(lower(trim(email)), sf_contact_id))
    FROM crm_contacts WHERE sf_contact_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'Supabase', user_email, CAST(NULL AS VARCHAR), md5(lower(trim(user_email)))
    FROM app_sessions WHERE user_email IS NOT NULL
)
SELECT md5(source_system || ':' || source_id) AS surrogate_key, unified_customer_id,
       source_system, source_id, source_name
FROM ids
