-- One row per play session and channel, with what the session started with.
WITH kept AS (
    SELECT * FROM conformed_events
    WHERE event LIKE 'ab_%'
       OR event IN ('session_start', 'local_notification_open', 'device_info', 'entry_point', 'game_play_start',
                    'iap_request_payment_success')
), sessions AS (
    SELECT
        play_session_id,
        min(time) AS acquisition_time,
        first(date ORDER BY time, date) AS acquisition_date,
        first(country_code ORDER BY time, country_code NULLS FIRST) AS first_country_code,
        first(country_name ORDER BY time, country_name NULLS FIRST) AS first_country_name,
        first(app_version ORDER BY time, app_version NULLS FIRST) AS first_app_version,
        first(app_build ORDER BY time, app_build NULLS FIRST) AS first_app_build,
        first(global_user_id ORDER BY time, global_user_id NULLS FIRST) AS first_global_user_id,
        first(channel ORDER BY time, channel NULLS FIRST) AS first_channel,
        first(game ORDER BY time, game NULLS FIRST) AS first_game,
        first(user_id ORDER BY time, user_id) FILTER (user_id IS NOT NULL) AS first_user_id,
        first(entry_point ORDER BY time, entry_point) FILTER (entry_point IS NOT NULL) AS first_entry_point,
        min(time) FILTER (event IN ('device_info', 'entry_point')) AS entry_timestamp,
        min(time) FILTER (event = 'iap_request_payment_success') AS first_purchase_time,
        min(time) FILTER (event = 'game_play_start') AS game_play_start_timestamp,
        max(1) FILTER (event = 'local_notification_open') AS entry_point_local_notification_open,
        lower(max(web_url)) AS web_url,
        lower(max(ab_test)) AS ab_test,
        lower(max(ab_group)) AS ab_group,
        list(DISTINCT id) AS ids
    FROM kept GROUP BY play_session_id
)
SELECT unnest(ids) AS id, * EXCLUDE (ids) FROM sessions
