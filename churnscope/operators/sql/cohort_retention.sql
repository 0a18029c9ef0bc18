-- Per month of a customer's first transaction and month since: who still transacts, and revenue.
WITH tx AS (
    SELECT DISTINCT transaction_id, unified_customer_id AS id, date_trunc('month', transaction_date)::DATE AS month, transaction_amount AS amount
    FROM fct_transactions WHERE unified_customer_id IS NOT NULL AND transaction_date IS NOT NULL
), cohorts AS (SELECT id, min(month) AS cohort_month FROM tx GROUP BY id),
sizes AS (SELECT cohort_month, count(*) AS customers FROM cohorts GROUP BY 1),
months AS (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month),
monthly AS (SELECT cohort_month, month, count(DISTINCT id) AS active, sum(amount) AS revenue FROM tx JOIN cohorts USING (id) GROUP BY 1, 2)
SELECT s.cohort_month, date_diff('month', s.cohort_month, m.month)::INT AS months_since, s.customers,
       coalesce(a.active, 0) AS active, coalesce(a.active, 0) / s.customers AS active_share, coalesce(a.revenue, 0.0) AS revenue
FROM sizes s JOIN months m ON m.month >= s.cohort_month LEFT JOIN monthly a ON a.cohort_month = s.cohort_month AND a.month = m.month
