-- People as the records reached from each other over shared emails and phones.
WITH RECURSIVE records AS (
  SELECT 'erp' AS source_system, name AS source_id, email_id AS email, mobile_no AS phone FROM erp_customers
  UNION ALL SELECT 'crm', sf_contact_id, email, phone FROM crm_contacts
  UNION ALL SELECT DISTINCT 'app', user_email, user_email, NULL FROM app_sessions WHERE user_email IS NOT NULL
  UNION ALL SELECT DISTINCT 'sheet', customer_email, customer_email, NULL FROM customer_notes WHERE customer_email IS NOT NULL
), ties AS (
  SELECT source_system || ':' || source_id AS record, 'email ' || lower(trim(email)) AS value FROM records
  WHERE lower(trim(email)) NOT IN ('', 'noemail@placeholder.invalid')
  UNION SELECT source_system || ':' || source_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g') FROM records
  WHERE regexp_replace(phone, '[^0-9]', '', 'g') <> ''
), reached AS (
  SELECT record, record AS other FROM (SELECT source_system || ':' || source_id AS record FROM records)
  UNION SELECT r.record, b.record FROM reached r JOIN ties a ON a.record = r.other JOIN ties b ON b.value = a.value
), people AS (SELECT record, min(other) AS least, count(*) AS record_count FROM reached GROUP BY record)
SELECT source_system, source_id, md5(least) AS person_id, record_count
FROM records JOIN people ON record = source_system || ':' || source_id
