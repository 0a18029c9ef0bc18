-- Child rows whose non-null reference has no parent, per relation and value.
SELECT 'erp_invoices.customer' AS relation, customer AS orphan_value, count(*) AS child_rows
FROM erp_invoices WHERE customer IS NOT NULL
  AND customer NOT IN (SELECT name FROM erp_customers WHERE name IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'erp_customers.territory', territory, count(*) FROM erp_customers
WHERE territory IS NOT NULL
  AND territory NOT IN (SELECT name FROM erp_territories WHERE name IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'crm_cases.sf_contact_id', sf_contact_id, count(*) FROM crm_cases
WHERE sf_contact_id IS NOT NULL
  AND sf_contact_id NOT IN (SELECT sf_contact_id FROM crm_contacts
                            WHERE sf_contact_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'crm_tasks.sf_contact_id', sf_contact_id, count(*) FROM crm_tasks
WHERE sf_contact_id IS NOT NULL
  AND sf_contact_id NOT IN (SELECT sf_contact_id FROM crm_contacts
                            WHERE sf_contact_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'app_events.session_id', session_id, count(*) FROM app_events
WHERE session_id IS NOT NULL
  AND session_id NOT IN (SELECT id FROM app_sessions WHERE id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'customer_notes.branch_id', branch_id, count(*) FROM customer_notes
WHERE branch_id IS NOT NULL
  AND branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL) GROUP BY 2
