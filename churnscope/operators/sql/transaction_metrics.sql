-- Lifetime and last-30-day invoice metrics per resolved customer.
SELECT unified_customer_id,
       count(*) AS total_transactions,
       CAST(sum(CAST(transaction_amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_transaction_amount,
       CAST(avg(CAST(transaction_amount AS DECIMAL(38, 10))) AS DOUBLE) AS avg_transaction_amount,
       min(transaction_date) AS first_transaction_date,
       max(transaction_date) AS last_transaction_date,
       count_if(transaction_status = 'Completed') AS completed_transactions,
       count_if(transaction_status = 'Pending') AS pending_transactions,
       count_if(transaction_status = 'Failed') AS failed_transactions,
       count_if(transaction_date >= DATE '2025-12-13') AS transactions_last_30d,
       coalesce(CAST(sum(CAST(transaction_amount AS DECIMAL(38, 10))) FILTER (WHERE transaction_date >= DATE '2025-12-13') AS DOUBLE), 0)
           AS amount_last_30d
FROM fct_transactions
WHERE unified_customer_id IS NOT NULL
GROUP BY unified_customer_id
