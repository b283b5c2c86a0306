-- Per play session (id not NULL): game of its earliest row (least game on ties) and length in whole seconds.
SELECT play_session_id, arg_min(game, (time, game)) AS game,
       CAST(floor(epoch_us(max(time)) / 1000000.0 - epoch_us(min(time)) / 1000000.0) AS BIGINT) AS length
FROM conformed_events WHERE play_session_id IS NOT NULL
GROUP BY 1
