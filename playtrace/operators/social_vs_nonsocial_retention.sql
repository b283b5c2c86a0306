-- Day-7 retention of users who touched a social session on their acquisition day versus the rest.
WITH last_day AS (SELECT max(acquisition_date) AS d FROM play_session_properties),
flags AS (
    SELECT u.game,
           EXISTS (SELECT 1 FROM social_session_instances AS i WHERE i.user_id = u.user_id AND i.game = u.game
                   AND i.date = u.acquisition_date) AS social,
           EXISTS (SELECT 1 FROM user_activity AS a WHERE a.user_id = u.user_id AND a.game IS NOT DISTINCT FROM u.game
                   AND a.active_date = u.acquisition_date + 7) AS a7
    FROM user_properties AS u CROSS JOIN last_day AS l
    WHERE u.acquisition_date + 7 <= l.d
)
SELECT game, social, CAST(count(*) AS BIGINT) AS users, CAST(sum(CASE WHEN a7 THEN 1 ELSE 0 END) AS BIGINT) AS retained_d7,
       sum(CASE WHEN a7 THEN 1 ELSE 0 END) / count(*) AS rate_d7
FROM flags GROUP BY 1, 2
