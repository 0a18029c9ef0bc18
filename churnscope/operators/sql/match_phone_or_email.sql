-- ERP customers matched to CRM contacts on digits-only phone or exact email.
WITH e AS (
    SELECT name, customer_name, regexp_replace(mobile_no, '[^0-9]', '', 'g') AS ph,
           email_id AS em FROM erp_customers
), c AS (
    SELECT sf_contact_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS nm,
           regexp_replace(phone, '[^0-9]', '', 'g') AS ph, email AS em FROM crm_contacts
), pairs AS (
    SELECT e.name AS erp_customer_id, c.sf_contact_id,
           bool_or(e.ph = c.ph) AS by_phone, bool_or(e.em = c.em) AS by_email
    FROM e JOIN c ON e.ph = c.ph OR e.em = c.em
    GROUP BY 1, 2
), rows AS (
    SELECT erp_customer_id, sf_contact_id,
           CASE WHEN by_phone AND by_email THEN 'both' WHEN by_phone THEN 'phone'
                ELSE 'email' END AS match_rule FROM pairs
    UNION ALL
    SELECT name, NULL, 'erp_only' FROM e
    WHERE name NOT IN (SELECT erp_customer_id FROM pairs)
    UNION ALL
    SELECT NULL, sf_contact_id, 'crm_only' FROM c
    WHERE sf_contact_id NOT IN (SELECT sf_contact_id FROM pairs)
)
SELECT md5(coalesce(r.erp_customer_id, '') || '|' || coalesce(r.sf_contact_id, '')) AS match_key,
       r.erp_customer_id, r.sf_contact_id, r.match_rule,
       CASE WHEN r.erp_customer_id IS NOT NULL THEN lower(trim(e.customer_name))
            ELSE lower(trim(c.nm)) END AS normalized_name
FROM rows r
LEFT JOIN e ON e.name = r.erp_customer_id
LEFT JOIN c ON c.sf_contact_id = r.sf_contact_id
