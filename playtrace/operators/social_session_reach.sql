-- Lifetime reach of each social session.
WITH makers AS (SELECT DISTINCT game, social_session_id, session_creator FROM social_session_interactions)
SELECT i.game, i.social_session_id, CAST(count(DISTINCT i.session_creator) AS BIGINT) AS creators,
       CAST(count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM makers AS m WHERE m.game = i.game
            AND m.social_session_id = i.social_session_id AND m.session_creator = i.user_id) THEN i.user_id END)
            AS BIGINT) AS participants,
       min(i.date_interaction) AS first_date, max(i.date_interaction) AS last_date,
       CAST(count(DISTINCT i.date_interaction) AS BIGINT) AS active_days, max(i.session_age) AS max_age
FROM social_session_interactions AS i GROUP BY 1, 2
