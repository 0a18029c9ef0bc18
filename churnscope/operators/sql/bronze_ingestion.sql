-- Load report of the bronze load: source system, table, rows and status.
WITH c AS (
    SELECT 'erpnext' AS source, 'erp_customers' AS table_name, count(*) AS row_count
    FROM erp_customers
    UNION ALL SELECT 'erpnext', 'erp_items', count(*) FROM erp_items
    UNION ALL SELECT 'erpnext', 'erp_territories', count(*) FROM erp_territories
    UNION ALL SELECT 'erpnext', 'erp_invoices', count(*) FROM erp_invoices
    UNION ALL SELECT 'salesforce', 'crm_contacts', count(*) FROM crm_contacts
    UNION ALL SELECT 'salesforce', 'crm_cases', count(*) FROM crm_cases
    UNION ALL SELECT 'salesforce', 'crm_tasks', count(*) FROM crm_tasks
    UNION ALL SELECT 'supabase', 'app_sessions', count(*) FROM app_sessions
    UNION ALL SELECT 'supabase', 'app_events', count(*) FROM app_events
    UNION ALL SELECT 'google_sheets', 'branches', count(*) FROM branches
    UNION ALL SELECT 'google_sheets', 'customer_notes', count(*) FROM customer_notes
)
SELECT source, table_name, CAST(row_count AS BIGINT) AS row_count,
       CASE WHEN row_count > 0 THEN 'OK' ELSE 'EMPTY' END AS status
FROM c
