-- Exact distinct active users per UTC event day and game across all five play feeds and the social feed.
WITH rows AS (
    SELECT time, game, CAST(user_id AS VARCHAR) AS user_id FROM topic1_events
    UNION ALL SELECT time, game, CAST(user_id AS VARCHAR) FROM topic2_events
    UNION ALL SELECT time, game, CAST(user_id AS VARCHAR) FROM topic3_events
    UNION ALL SELECT time, game, CAST(user_id AS VARCHAR) FROM topic4_events
    UNION ALL SELECT time, game, CAST(user_id AS VARCHAR) FROM topic5_events
    UNION ALL SELECT time, game, CAST(user_id AS VARCHAR) FROM social_feed
)
SELECT CAST(timezone('UTC', time) AS DATE) AS date, game, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM rows WHERE user_id IS NOT NULL
GROUP BY 1, 2
