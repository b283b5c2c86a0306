-- Rows that arrived two or more days after their UTC event day, per feed, event day and arrival date.
WITH rows AS (
    SELECT 'topic1_events' AS feed, date, time, CAST(user_id AS VARCHAR) AS user_id FROM topic1_events
    UNION ALL SELECT 'topic2_events', date, time, CAST(user_id AS VARCHAR) FROM topic2_events
    UNION ALL SELECT 'topic3_events', date, time, CAST(user_id AS VARCHAR) FROM topic3_events
    UNION ALL SELECT 'topic4_events', date, time, CAST(user_id AS VARCHAR) FROM topic4_events
    UNION ALL SELECT 'topic5_events', date, time, CAST(user_id AS VARCHAR) FROM topic5_events
    UNION ALL SELECT 'social_feed', date, time, CAST(user_id AS VARCHAR) FROM social_feed
),
dated AS (SELECT feed, CAST(timezone('UTC', time) AS DATE) AS event_day, date AS arrival_date, user_id FROM rows)
SELECT feed, event_day, arrival_date, CAST(count(*) AS BIGINT) AS missed_rows,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM dated WHERE datediff('day', event_day, arrival_date) >= 2
GROUP BY 1, 2, 3
