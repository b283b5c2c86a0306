-- Day-1 and day-7 retention of campaign-labelled users per campaign and cohort.
WITH last_day AS (SELECT max(acquisition_date) AS d FROM play_session_properties),
labelled AS (
    SELECT DISTINCT campaign_name, cohort, game, user_id FROM campaign_users
    WHERE campaign_name IS NOT NULL AND cohort IS NOT NULL
)
SELECT l.campaign_name, l.cohort, CAST(count(*) AS BIGINT) AS users,
       CAST(sum(CASE WHEN l.cohort + 1 <= d.d AND EXISTS (SELECT 1 FROM user_activity AS a WHERE a.user_id = l.user_id
                AND a.game = l.game AND a.active_date = l.cohort + 1) THEN 1 ELSE 0 END) AS BIGINT) AS retained_d1,
       CAST(sum(CASE WHEN l.cohort + 7 <= d.d AND EXISTS (SELECT 1 FROM user_activity AS a WHERE a.user_id = l.user_id
                AND a.game = l.game AND a.active_date = l.cohort + 7) THEN 1 ELSE 0 END) AS BIGINT) AS retained_d7
FROM labelled AS l CROSS JOIN last_day AS d
GROUP BY 1, 2
