-- Per feed and partition date: rows, repeated deliveries, missing ids, late and early rows.
WITH grouped AS (
    SELECT 'topic1_events' AS feed, date, n, user_id IS NULL AS nu, play_session_id IS NULL AS ns,
           date > CAST(timezone('UTC', time) AS DATE) AS late, date < CAST(timezone('UTC', time) AS DATE) AS early
    FROM (SELECT *, count(*) AS n FROM topic1_events GROUP BY ALL) AS g_topic1_events
    UNION ALL
    SELECT 'topic2_events' AS feed, date, n, user_id IS NULL AS nu, play_session_id IS NULL AS ns,
           date > CAST(timezone('UTC', time) AS DATE) AS late, date < CAST(timezone('UTC', time) AS DATE) AS early
    FROM (SELECT *, count(*) AS n FROM topic2_events GROUP BY ALL) AS g_topic2_events
    UNION ALL
    SELECT 'topic3_events' AS feed, date, n, user_id IS NULL AS nu, play_session_id IS NULL AS ns,
           date > CAST(timezone('UTC', time) AS DATE) AS late, date < CAST(timezone('UTC', time) AS DATE) AS early
    FROM (SELECT *, count(*) AS n FROM topic3_events GROUP BY ALL) AS g_topic3_events
    UNION ALL
    SELECT 'topic4_events' AS feed, date, n, user_id IS NULL AS nu, play_session_id IS NULL AS ns,
           date > CAST(timezone('UTC', time) AS DATE) AS late, date < CAST(timezone('UTC', time) AS DATE) AS early
    FROM (SELECT *, count(*) AS n FROM topic4_events GROUP BY ALL) AS g_topic4_events
    UNION ALL
    SELECT 'topic5_events' AS feed, date, n, user_id IS NULL AS nu, play_session_id IS NULL AS ns,
           date > CAST(timezone('UTC', time) AS DATE) AS late, date < CAST(timezone('UTC', time) AS DATE) AS early
    FROM (SELECT *, count(*) AS n FROM topic5_events GROUP BY ALL) AS g_topic5_events
    UNION ALL
    SELECT 'social_feed' AS feed, date, n, user_id IS NULL AS nu, social_session_id IS NULL AS ns,
           date > CAST(timezone('UTC', time) AS DATE) AS late, date < CAST(timezone('UTC', time) AS DATE) AS early
    FROM (SELECT *, count(*) AS n FROM social_feed GROUP BY ALL) AS g_social_feed
)
SELECT feed, date, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN nu THEN n ELSE 0 END) AS BIGINT) AS null_user_id,
       CAST(sum(CASE WHEN ns THEN n ELSE 0 END) AS BIGINT) AS null_session_id,
       CAST(sum(CASE WHEN late THEN n ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(sum(CASE WHEN early THEN n ELSE 0 END) AS BIGINT) AS early_rows
FROM grouped GROUP BY 1, 2
