-- Day-1 and day-7 retention by game, first channel and first entry point.
WITH last_day AS (SELECT max(acquisition_date) AS d FROM play_session_properties),
flags AS (
    SELECT u.game, u.first_channel, u.first_entry_point,
           u.acquisition_date + 1 <= l.d AS e1, u.acquisition_date + 7 <= l.d AS e7,
           EXISTS (SELECT 1 FROM user_activity AS a WHERE a.user_id = u.user_id AND a.game IS NOT DISTINCT FROM u.game
                   AND a.active_date = u.acquisition_date + 1) AS a1,
           EXISTS (SELECT 1 FROM user_activity AS a WHERE a.user_id = u.user_id AND a.game IS NOT DISTINCT FROM u.game
                   AND a.active_date = u.acquisition_date + 7) AS a7
    FROM user_properties AS u CROSS JOIN last_day AS l
)
SELECT game, first_channel, first_entry_point,
       CAST(sum(CASE WHEN e1 THEN 1 ELSE 0 END) AS BIGINT) AS eligible_d1,
       CAST(sum(CASE WHEN e1 AND a1 THEN 1 ELSE 0 END) AS BIGINT) AS retained_d1,
       sum(CASE WHEN e1 AND a1 THEN 1 ELSE 0 END) / nullif(sum(CASE WHEN e1 THEN 1 ELSE 0 END), 0) AS rate_d1,
       CAST(sum(CASE WHEN e7 THEN 1 ELSE 0 END) AS BIGINT) AS eligible_d7,
       CAST(sum(CASE WHEN e7 AND a7 THEN 1 ELSE 0 END) AS BIGINT) AS retained_d7,
       sum(CASE WHEN e7 AND a7 THEN 1 ELSE 0 END) / nullif(sum(CASE WHEN e7 THEN 1 ELSE 0 END), 0) AS rate_d7
FROM flags GROUP BY 1, 2, 3
