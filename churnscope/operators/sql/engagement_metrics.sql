-- Lifetime and last-30-day digital engagement per resolved customer.
SELECT unified_customer_id,
       CAST(sum(session_count) AS BIGINT) AS total_sessions,
       CAST(sum(total_session_duration_seconds) AS BIGINT) AS total_session_duration_seconds,
       avg(avg_session_duration_seconds) AS avg_session_duration_seconds,
       CAST(sum(event_count) AS BIGINT) AS total_events,
       avg(engagement_score) AS avg_engagement_score,
       max(engagement_score) AS max_engagement_score,
       min(engagement_date) AS first_engagement_date,
       max(engagement_date) AS last_engagement_date,
       count(DISTINCT engagement_date) AS engagement_days,
       CAST(coalesce(sum(session_count) FILTER (WHERE engagement_date >= DATE '2025-12-13'), 0)
            AS BIGINT) AS sessions_last_30d,
       CAST(coalesce(sum(event_count) FILTER (WHERE engagement_date >= DATE '2025-12-13'), 0)
            AS BIGINT) AS events_last_30d
FROM fct_digital_engagement
WHERE unified_customer_id IS NOT NULL
GROUP BY unified_customer_id
