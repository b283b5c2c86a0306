-- Social session ids with more than 1% of the social feed rows that carry an id (exact counts).
WITH rows AS (SELECT social_session_id FROM social_feed WHERE social_session_id IS NOT NULL),
counts AS (SELECT social_session_id, count(*) AS n FROM rows GROUP BY 1)
SELECT social_session_id, CAST(n AS BIGINT) AS est_rows, n / (SELECT count(*) FROM rows) AS share
FROM counts WHERE n > 0.01 * (SELECT count(*) FROM rows)
