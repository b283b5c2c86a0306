-- Top ten creators per game by distinct users brought in, ties kept.
WITH per AS (
    SELECT game, session_creator, count(DISTINCT user_id) AS participants
    FROM social_session_interactions
    WHERE session_creator IS NOT NULL AND user_id IS NOT NULL AND user_id <> session_creator
    GROUP BY 1, 2
)
SELECT game, session_creator, CAST(participants AS BIGINT) AS participants, CAST(rnk AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY game ORDER BY participants DESC) AS rnk FROM per) AS r
WHERE rnk <= 10
