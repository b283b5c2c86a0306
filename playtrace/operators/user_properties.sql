-- Per user and game: the first session's attributes (least acquisition_time, then id) and the session count.
WITH ranked AS (
    SELECT first_user_id AS user_id, first_game AS game, acquisition_date, acquisition_time, first_channel,
           first_country_code, first_app_version, first_entry_point,
           row_number() OVER (PARTITION BY first_user_id, first_game ORDER BY acquisition_time, id) AS rn
    FROM play_session_properties WHERE first_user_id IS NOT NULL
),
counts AS (
    SELECT first_user_id AS user_id, first_game AS game,
           count(DISTINCT play_session_id) + max(CASE WHEN play_session_id IS NULL THEN 1 ELSE 0 END) AS sessions
    FROM play_session_properties WHERE first_user_id IS NOT NULL
    GROUP BY first_user_id, first_game
)
SELECT r.user_id, r.game, r.acquisition_date, r.acquisition_time, r.first_channel, r.first_country_code,
       r.first_app_version, r.first_entry_point, CAST(c.sessions AS BIGINT) AS sessions
FROM ranked AS r JOIN counts AS c ON r.user_id = c.user_id AND r.game IS NOT DISTINCT FROM c.game
WHERE r.rn = 1
