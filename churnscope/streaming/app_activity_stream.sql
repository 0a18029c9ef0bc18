-- Per raw email and session-start date: sessions, seconds, events (each id once)
-- credited to their session's day, and distinct event types.
WITH s AS (
    SELECT DISTINCT ON (id) id, user_email,
           CAST(TRY_CAST(session_start AS TIMESTAMP) AS DATE) AS activity_date,
           date_sub('second', TRY_CAST(session_start AS TIMESTAMP),
                    TRY_CAST(session_end AS TIMESTAMP)) AS secs
    FROM app_sessions
    WHERE user_email IS NOT NULL AND TRY_CAST(session_start AS TIMESTAMP) IS NOT NULL
), e AS (
    SELECT DISTINCT ON (id) id, session_id, event_type FROM app_events WHERE id IS NOT NULL
), sm AS (
    SELECT user_email, activity_date, count(DISTINCT id) AS sessions,
           CAST(sum(secs) AS BIGINT) AS total_seconds
    FROM s GROUP BY user_email, activity_date
), em AS (
    SELECT s.user_email, s.activity_date, count(*) AS events,
           count(DISTINCT e.event_type) AS event_types
    FROM e JOIN s ON e.session_id = s.id
    WHERE e.event_type IS NOT NULL
    GROUP BY s.user_email, s.activity_date
)
SELECT sm.user_email, sm.activity_date, CAST(sm.sessions AS BIGINT) AS sessions,
       sm.total_seconds, CAST(coalesce(em.events, 0) AS BIGINT) AS events,
       CAST(coalesce(em.event_types, 0) AS BIGINT) AS event_types
FROM sm LEFT JOIN em USING (user_email, activity_date)
