-- Per acquisition day and game: play sessions reaching entry, first play, notification open and purchase.
SELECT acquisition_date AS date, first_game AS game,
       CAST(count(DISTINCT play_session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT CASE WHEN entry_timestamp IS NOT NULL THEN play_session_id END) AS BIGINT) AS with_entry,
       CAST(count(DISTINCT CASE WHEN game_play_start_timestamp IS NOT NULL THEN play_session_id END) AS BIGINT) AS with_play,
       CAST(count(DISTINCT CASE WHEN entry_point_local_notification_open IS NOT NULL THEN play_session_id END) AS BIGINT)
           AS with_notification,
       CAST(count(DISTINCT CASE WHEN first_purchase_time IS NOT NULL THEN play_session_id END) AS BIGINT) AS with_purchase
FROM play_session_properties WHERE play_session_id IS NOT NULL
GROUP BY 1, 2
