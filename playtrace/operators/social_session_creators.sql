-- The participants at a social session's earliest time, and when each was acquired.
WITH present AS (
    SELECT * FROM social_session_instances WHERE date >= DATE '2022-01-01'
), openings AS (
    SELECT game, social_session_id, min(time) AS time FROM present GROUP BY game, social_session_id
)
SELECT
    present.*,
    md5(concat(user_id, '-', game, '-', social_session_id)) AS id,
    (SELECT min(a.acquisition_date) FROM user_acquisition_dates a
     WHERE a.user_id = present.user_id AND a.game = present.game) AS acquisition_date
FROM present SEMI JOIN openings USING (game, social_session_id, time)
