-- Earliest anonymous-channel acquisition date per user and game.
SELECT first_user_id AS user_id, first_game AS game, min(acquisition_date) AS acquisition_date
FROM play_session_properties
WHERE first_channel = 'anonymous_channel'
GROUP BY first_user_id, first_game
