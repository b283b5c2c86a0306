-- Purchase conversion of play sessions per game, experiment and group.
SELECT first_game AS game, ab_test, ab_group,
       CAST(count(DISTINCT play_session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT CASE WHEN first_purchase_time IS NOT NULL THEN play_session_id END) AS BIGINT) AS purchasers,
       count(DISTINCT CASE WHEN first_purchase_time IS NOT NULL THEN play_session_id END) / count(DISTINCT play_session_id)
           AS conversion
FROM play_session_properties WHERE play_session_id IS NOT NULL AND ab_test IS NOT NULL
GROUP BY 1, 2, 3
