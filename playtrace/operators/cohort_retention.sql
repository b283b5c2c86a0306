-- Day-N retention (N = 0..30) per game and acquisition cohort, up to the last acquisition date.
WITH last_day AS (SELECT max(acquisition_date) AS d FROM play_session_properties),
cohorts AS (
    SELECT game, acquisition_date AS cohort_date, count(*) AS cohort_users FROM user_properties GROUP BY 1, 2
),
grid AS (
    SELECT c.game, c.cohort_date, c.cohort_users, CAST(n.day_n AS INTEGER) AS day_n
    FROM cohorts AS c CROSS JOIN last_day CROSS JOIN range(0, 31) AS n(day_n)
    WHERE c.cohort_date + CAST(n.day_n AS INTEGER) <= last_day.d
),
hits AS (
    SELECT u.game, u.acquisition_date AS cohort_date,
           CAST(datediff('day', u.acquisition_date, a.active_date) AS INTEGER) AS day_n,
           count(DISTINCT u.user_id) AS retained
    FROM user_properties AS u
    JOIN user_activity AS a ON u.user_id = a.user_id AND u.game IS NOT DISTINCT FROM a.game
    GROUP BY 1, 2, 3
)
SELECT g.game, g.cohort_date, g.day_n, CAST(g.cohort_users AS BIGINT) AS cohort_users,
       CAST(coalesce(h.retained, 0) AS BIGINT) AS retained_users,
       coalesce(h.retained, 0) / g.cohort_users AS retention
FROM grid AS g
LEFT JOIN hits AS h ON g.game IS NOT DISTINCT FROM h.game AND g.cohort_date = h.cohort_date AND g.day_n = h.day_n
