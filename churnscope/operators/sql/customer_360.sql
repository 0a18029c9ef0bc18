-- Customer profile: the dimension left-joined to the three metric sets.
SELECT d.unified_customer_id, d.erp_customer_id, d.sf_contact_id, d.app_customer_email,
       d.customer_name, d.email, d.phone, d.gender, d.customer_type, d.customer_group,
       d.territory, d.lead_source, d.tenure_days,
       CAST(round(d.tenure_days / 3.0) AS BIGINT) / 10.0 AS tenure_months,
       CASE WHEN d.tenure_days <= 90 THEN 'New' WHEN d.tenure_days <= 365 THEN 'Established'
            WHEN d.tenure_days <= 730 THEN 'Loyal' ELSE 'Long-term' END AS tenure_segment,
       CAST(coalesce(t.total_transactions, 0) AS BIGINT) AS total_transactions,
       coalesce(t.total_transaction_amount, 0) AS total_transaction_amount,
       coalesce(t.avg_transaction_amount, 0) AS avg_transaction_amount,
       t.first_transaction_date, t.last_transaction_date,
       CAST(coalesce(t.completed_transactions, 0) AS BIGINT) AS completed_transactions,
       CAST(coalesce(t.failed_transactions, 0) AS BIGINT) AS failed_transactions,
       CAST(coalesce(t.transactions_last_30d, 0) AS BIGINT) AS transactions_last_30d,
       coalesce(t.amount_last_30d, 0) AS amount_last_30d,
       CAST(coalesce(s.total_cases, 0) AS BIGINT) AS total_support_cases,
       CAST(coalesce(s.open_cases, 0) AS BIGINT) AS open_support_cases,
       CAST(coalesce(s.high_priority_cases, 0) AS BIGINT) AS high_priority_cases,
       coalesce(s.avg_priority_score, 0) AS avg_case_priority,
       s.avg_resolution_days, s.first_case_date, s.last_case_date,
       d.total_app_sessions, d.is_digitally_active,
       CAST(coalesce(e.total_sessions, 0) AS BIGINT) AS total_digital_sessions,
       CAST(coalesce(e.total_events, 0) AS BIGINT) AS total_digital_events,
       coalesce(e.avg_engagement_score, 0) AS avg_engagement_score,
       CAST(coalesce(e.engagement_days, 0) AS BIGINT) AS engagement_days,
       e.first_engagement_date, e.last_engagement_date,
       CAST(coalesce(e.sessions_last_30d, 0) AS BIGINT) AS sessions_last_30d,
       CAST(coalesce(e.events_last_30d, 0) AS BIGINT) AS events_last_30d,
       d.note_count AS rm_note_count, d.last_note_date AS rm_last_note_date,
       CAST(DATE '2026-01-12' - t.last_transaction_date AS BIGINT) AS days_since_last_transaction,
       CAST(DATE '2026-01-12' - e.last_engagement_date AS BIGINT) AS days_since_last_engagement,
       CAST(date_sub('day', s.last_case_date, TIMESTAMP '2026-01-12 00:00:00') AS BIGINT)
           AS days_since_last_case,
       d.primary_source
FROM dim_customer_unified d
LEFT JOIN transaction_metrics t USING (unified_customer_id)
LEFT JOIN support_metrics s USING (unified_customer_id)
LEFT JOIN engagement_metrics e USING (unified_customer_id)
