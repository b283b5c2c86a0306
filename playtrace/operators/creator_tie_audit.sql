-- Social sessions with two or more creator rows tied on the earliest time.
SELECT game, social_session_id, CAST(count(*) AS BIGINT) AS creator_rows,
       CAST(count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS creators,
       CAST(count(DISTINCT country_code) + max(CASE WHEN country_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS countries,
       min(time) AS first_time
FROM social_session_creators
GROUP BY 1, 2
HAVING count(*) >= 2
