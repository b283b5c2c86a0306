-- Each participation with the creator of its session and the session's age; creators' own first days are left out.
WITH pairs AS (
    SELECT
        present.date AS date_interaction, game, country_code, present.user_id, creator.acquisition_date,
        social_session_id, creator.date AS session_creation_date, creator.user_id AS session_creator,
        present.date - creator.date AS session_age
    FROM social_session_instances present
    JOIN social_session_creators creator USING (social_session_id, game, country_code)
    WHERE present.date >= DATE '2022-01-01'
)
SELECT * FROM pairs WHERE session_age <> 0 OR user_id <> session_creator
