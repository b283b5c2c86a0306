-- Days from a creator's acquisition to the session they created, per game.
SELECT game, CAST(datediff('day', acquisition_date, date) AS BIGINT) AS lag_days,
       CAST(count(DISTINCT user_id) AS BIGINT) AS creators, CAST(count(DISTINCT social_session_id) AS BIGINT) AS sessions
FROM social_session_creators WHERE user_id IS NOT NULL AND acquisition_date IS NOT NULL
GROUP BY 1, 2
