-- Rows of the extracts to hold back, per key and reason. Parents come before their children.
WITH territories AS (
    SELECT name AS id, NULL AS missing, [creation, modified] AS dates, true AS parent, row_number() OVER (PARTITION BY name) AS copy FROM erp_territories
), items AS (
    SELECT name AS id, NULL AS missing, [creation, modified] AS dates, true AS parent, row_number() OVER (PARTITION BY name) AS copy FROM erp_items
), branch AS (
    SELECT branch_id AS id, NULL AS missing, [opened_date] AS dates, true AS parent, row_number() OVER (PARTITION BY branch_id) AS copy FROM branches
), contacts AS (
    SELECT sf_contact_id AS id, NULL AS missing, [created_date, modified_date] AS dates, true AS parent, row_number() OVER (PARTITION BY sf_contact_id) AS copy FROM crm_contacts
), sessions AS (
    SELECT id, NULL AS missing, [session_start, session_end, created_at] AS dates, true AS parent, row_number() OVER (PARTITION BY id) AS copy FROM app_sessions
), roots AS (
    SELECT 'erp_territories' AS t, * FROM territories UNION ALL SELECT 'erp_items', * FROM items UNION ALL SELECT 'branches', * FROM branch
    UNION ALL SELECT 'crm_contacts', * FROM contacts UNION ALL SELECT 'app_sessions', * FROM sessions
), clean_roots AS (
    SELECT t, id FROM roots WHERE copy = 1 AND len(list_filter(dates, lambda d: d IS NOT NULL AND NOT (
        regexp_matches(d, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?\z') AND TRY_CAST(d AS TIMESTAMP) IS NOT NULL))) = 0
), customers AS (
    SELECT 'erp_customers' AS t, name AS id, NULL AS missing, [creation, modified] AS dates,
           territory IS NULL OR territory IN (SELECT id FROM clean_roots WHERE t = 'erp_territories') AS parent,
           row_number() OVER (PARTITION BY name) AS copy FROM erp_customers
), clean_customers AS (
    SELECT id FROM customers WHERE copy = 1 AND parent AND len(list_filter(dates, lambda d: d IS NOT NULL AND NOT (
        regexp_matches(d, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?\z') AND TRY_CAST(d AS TIMESTAMP) IS NOT NULL))) = 0
), every_row AS (
    SELECT t, id, false AS missing, dates, parent, copy FROM roots
    UNION ALL SELECT t, id, false, dates, parent, copy FROM customers
    UNION ALL SELECT 'erp_invoices', name, customer IS NULL, [posting_date, due_date, creation, modified],
        customer IS NULL OR customer IN (SELECT id FROM clean_customers), row_number() OVER (PARTITION BY name) FROM erp_invoices
    UNION ALL SELECT 'crm_cases', sf_case_id, false, [created_date, closed_date],
        sf_contact_id IS NULL OR sf_contact_id IN (SELECT id FROM clean_roots WHERE t = 'crm_contacts'), row_number() OVER (PARTITION BY sf_case_id) FROM crm_cases
    UNION ALL SELECT 'crm_tasks', sf_task_id, false, [activity_date],
        sf_contact_id IS NULL OR sf_contact_id IN (SELECT id FROM clean_roots WHERE t = 'crm_contacts'), row_number() OVER (PARTITION BY sf_task_id) FROM crm_tasks
    UNION ALL SELECT 'app_events', id, false, [event_timestamp, created_at],
        session_id IS NULL OR session_id IN (SELECT id FROM clean_roots WHERE t = 'app_sessions'), row_number() OVER (PARTITION BY id) FROM app_events
    UNION ALL SELECT 'customer_notes', note_id, customer_email IS NULL, [note_date],
        branch_id IS NULL OR branch_id IN (SELECT id FROM clean_roots WHERE t = 'branches'), row_number() OVER (PARTITION BY note_id) FROM customer_notes
), reasons AS (
    SELECT t, id, 'repeated' AS reason FROM every_row WHERE copy > 1
    UNION ALL SELECT t, id, 'missing' FROM every_row WHERE missing
    UNION ALL SELECT t, id, 'no_parent' FROM every_row WHERE NOT parent
    UNION ALL SELECT t, id, 'bad_date' FROM every_row WHERE len(list_filter(dates, lambda d: d IS NOT NULL AND NOT (
        regexp_matches(d, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?\z') AND TRY_CAST(d AS TIMESTAMP) IS NOT NULL))) > 0
)
SELECT t AS table_name, id AS record_id, reason, count(*) AS row_count FROM reasons GROUP BY ALL
