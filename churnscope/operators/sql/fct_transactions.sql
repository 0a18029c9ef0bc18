-- Every invoice with its unified customer (by ERP id) and calendar parts.
SELECT md5(i.name) AS transaction_key, d.unified_customer_id, i.customer AS erp_customer_id,
       i.name AS transaction_id, i.territory,
       TRY_CAST(i.posting_date AS DATE) AS transaction_date,
       TRY_CAST(i.due_date AS DATE) AS due_date,
       CAST(year(TRY_CAST(i.posting_date AS DATE)) AS INTEGER) AS transaction_year,
       CAST(month(TRY_CAST(i.posting_date AS DATE)) AS INTEGER) AS transaction_month,
       CAST(dayofweek(TRY_CAST(i.posting_date AS DATE)) + 1 AS INTEGER) AS transaction_day_of_week,
       i.grand_total AS transaction_amount, i.status AS transaction_status,
       TRY_CAST(i.creation AS TIMESTAMP) AS created_at
FROM erp_invoices i
LEFT JOIN dim_customer_unified d ON d.erp_customer_id = i.customer
