-- Share of each day's new play sessions per game running each app version.
WITH s AS (
    SELECT acquisition_date AS date, first_game AS game, first_app_version AS app_version,
           count(DISTINCT play_session_id) AS sessions
    FROM play_session_properties WHERE play_session_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT date, game, app_version, CAST(sessions AS BIGINT) AS sessions,
       sessions / sum(sessions) OVER (PARTITION BY date, game) AS share
FROM s
