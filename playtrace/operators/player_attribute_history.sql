-- Versions of each player's country, app version and channel: runs of sessions that agree in all three.
WITH sessions AS (
    SELECT DISTINCT play_session_id, first_user_id AS user_id, first_game AS game, acquisition_time AS since,
           first_country_code AS country_code, first_app_version AS app_version, first_channel AS channel
    FROM play_session_properties WHERE play_session_id IS NOT NULL AND first_user_id IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, game ORDER BY since, play_session_id) AS place FROM sessions
), starts AS (
    SELECT b.*, row_number() OVER (PARTITION BY b.user_id, b.game ORDER BY b.place) AS version
    FROM placed b LEFT JOIN placed a ON a.user_id = b.user_id AND a.game IS NOT DISTINCT FROM b.game AND a.place = b.place - 1
    WHERE a.place IS NULL OR a.country_code IS DISTINCT FROM b.country_code OR a.app_version IS DISTINCT FROM b.app_version
       OR a.channel IS DISTINCT FROM b.channel
)
SELECT s.user_id, s.game, CAST(s.version AS INTEGER) AS version, s.country_code, s.app_version, s.channel, s.since AS valid_from,
       any_value(n.since) AS valid_to, count(*) AS sessions
FROM starts s
LEFT JOIN starts n ON n.user_id = s.user_id AND n.game IS NOT DISTINCT FROM s.game AND n.version = s.version + 1
JOIN placed p ON p.user_id = s.user_id AND p.game IS NOT DISTINCT FROM s.game AND p.place >= s.place AND (n.place IS NULL OR p.place < n.place)
GROUP BY ALL
