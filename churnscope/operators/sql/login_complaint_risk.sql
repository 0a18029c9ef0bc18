-- Risk level from days since the last app login and complaints in 90 days.
WITH logins AS (
    SELECT lower(trim(user_email)) AS m, max(TRY_CAST(session_start AS TIMESTAMP)) AS last_login
    FROM app_sessions WHERE user_email IS NOT NULL GROUP BY 1
), complaints AS (
    SELECT unified_customer_id, count(*) AS n FROM fct_support_cases
    WHERE unified_customer_id IS NOT NULL AND created_at >= TIMESTAMP '2025-10-14 00:00:00'
    GROUP BY 1
), base AS (
    SELECT d.unified_customer_id,
           date_sub('day', l.last_login, TIMESTAMP '2026-01-12 00:00:00') AS login_days,
           coalesce(c.n, 0) AS complaints_90d,
           coalesce(TRY_CAST(e.creation AS TIMESTAMP), TRY_CAST(k.created_date AS TIMESTAMP))
               AS created
    FROM dim_customer_unified d
    LEFT JOIN logins l ON l.m = lower(trim(d.email))
    LEFT JOIN complaints c USING (unified_customer_id)
    LEFT JOIN erp_customers e ON e.name = d.erp_customer_id
    LEFT JOIN crm_contacts k ON k.sf_contact_id = d.sf_contact_id
)
SELECT unified_customer_id, CAST(coalesce(login_days, 999) AS BIGINT) AS days_since_login,
       CAST(complaints_90d AS BIGINT) AS complaints_90d,
       CAST(date_sub('month', created, TIMESTAMP '2026-01-12 00:00:00') AS BIGINT) AS tenure_months,
       CASE WHEN login_days > 30 AND complaints_90d >= 2 THEN 'HIGH_RISK'
            WHEN login_days > 14 OR complaints_90d >= 1 THEN 'MEDIUM_RISK'
            ELSE 'LOW_RISK' END AS risk_level
FROM base
