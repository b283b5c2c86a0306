-- Each user's exposures per game, lower-cased test and group: first time and row count.
SELECT game, user_id, lower(ab_test) AS ab_test, lower(ab_group) AS ab_group,
       min(time) AS first_exposure_time, CAST(count(*) AS BIGINT) AS exposures
FROM conformed_events
WHERE event LIKE 'ab_%' AND ab_test IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2, 3, 4
