-- Daily engagement per raw app email, with events credited to their session's day.
WITH s AS (
    SELECT id, user_email, CAST(TRY_CAST(session_start AS TIMESTAMP) AS DATE) AS d,
           date_sub('second', TRY_CAST(session_start AS TIMESTAMP),
                    TRY_CAST(session_end AS TIMESTAMP)) AS secs, device_type
    FROM app_sessions
    WHERE user_email IS NOT NULL AND TRY_CAST(session_start AS TIMESTAMP) IS NOT NULL
), sm AS (
    SELECT user_email, d, count(DISTINCT id) AS session_count,
           CAST(sum(secs) AS BIGINT) AS total_secs, avg(secs) AS avg_secs,
           count(DISTINCT device_type) AS devices
    FROM s GROUP BY user_email, d
), em AS (
    SELECT s.user_email, s.d, count(*) AS event_count,
           count(DISTINCT e.event_type) AS unique_event_types
    FROM app_events e JOIN s ON e.session_id = s.id
    WHERE e.event_type IS NOT NULL
    GROUP BY s.user_email, s.d
), dim AS (
    SELECT lower(trim(email)) AS m, unified_customer_id
    FROM dim_customer_unified WHERE email IS NOT NULL
)
SELECT md5(coalesce(dim.unified_customer_id, sm.user_email) || ':' || strftime(sm.d, '%Y-%m-%d'))
           AS engagement_key,
       dim.unified_customer_id, sm.user_email AS customer_email, sm.d AS engagement_date,
       CAST(year(sm.d) AS INTEGER) AS engagement_year,
       CAST(month(sm.d) AS INTEGER) AS engagement_month,
       CAST(dayofweek(sm.d) + 1 AS INTEGER) AS engagement_day_of_week,
       CAST(sm.session_count AS BIGINT) AS session_count,
       sm.total_secs AS total_session_duration_seconds,
       sm.avg_secs AS avg_session_duration_seconds,
       CAST(sm.devices AS BIGINT) AS device_types_used,
       CAST(coalesce(em.event_count, 0) AS BIGINT) AS event_count,
       CAST(coalesce(em.unique_event_types, 0) AS BIGINT) AS unique_event_types,
       10 * sm.session_count + coalesce(sm.total_secs, 0) / 60.0
           + 2 * coalesce(em.event_count, 0) AS engagement_score
FROM sm
LEFT JOIN em ON em.user_email = sm.user_email AND em.d = sm.d
LEFT JOIN dim ON dim.m = lower(trim(sm.user_email))
