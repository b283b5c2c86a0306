-- Per game: whole seconds from session start to first purchase, count, lower median and maximum.
WITH s AS (
    SELECT DISTINCT play_session_id, first_game AS game,
           CAST(floor(epoch_us(first_purchase_time) / 1000000.0 - epoch_us(acquisition_time) / 1000000.0) AS BIGINT)
               AS seconds
    FROM play_session_properties WHERE play_session_id IS NOT NULL AND first_purchase_time IS NOT NULL
)
SELECT game, CAST(count(*) AS BIGINT) AS purchasing_sessions,
       CAST(quantile_disc(seconds, 0.5) AS BIGINT) AS median_seconds, max(seconds) AS max_seconds
FROM s GROUP BY game
