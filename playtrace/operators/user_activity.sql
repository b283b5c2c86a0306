-- The days each user started a play session in each game.
SELECT DISTINCT first_user_id AS user_id, first_game AS game, acquisition_date AS active_date
FROM play_session_properties WHERE first_user_id IS NOT NULL
