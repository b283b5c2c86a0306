-- Per day and game: users with a play session, split into newly acquired and returning.
SELECT a.active_date AS date, a.game, CAST(count(DISTINCT a.user_id) AS BIGINT) AS active_users,
       CAST(count(DISTINCT CASE WHEN u.acquisition_date = a.active_date THEN a.user_id END) AS BIGINT) AS new_users,
       CAST(count(DISTINCT a.user_id) - count(DISTINCT CASE WHEN u.acquisition_date = a.active_date THEN a.user_id END)
            AS BIGINT) AS returning_users
FROM user_activity AS a
LEFT JOIN user_properties AS u ON a.user_id = u.user_id AND a.game IS NOT DISTINCT FROM u.game
GROUP BY 1, 2
