-- Interactions, users and sessions per game and session age.
SELECT game, session_age, CAST(count(*) AS BIGINT) AS interactions, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT social_session_id) AS BIGINT) AS sessions
FROM social_session_interactions GROUP BY 1, 2
