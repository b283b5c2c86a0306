-- The five play-feed readings conformed to the 17-column staging row, stacked with duplicates.
-- Template fields: {floor} (history floor of readings 1, 2, 4, 5), {third_table} and {third_floor}
-- (the third reading), {since} (an extra lower bound on every reading, or a date before all data).
WITH readings AS (
    SELECT date, time, global_user_id, CAST(user_id AS VARCHAR) AS user_id, country_code, country_name,
           play_session_id, channel, game, app_version, app_build, event, web_url, entry_point, _params
    FROM topic1_events WHERE date >= DATE '{floor}' AND date >= DATE '{since}'
    UNION ALL
    SELECT date, time, global_user_id, CAST(user_id AS VARCHAR), country_code, country_name,
           play_session_id, channel, game, app_version, app_build, event, web_url, entry_point, _params
    FROM topic2_events WHERE date >= DATE '{floor}' AND date >= DATE '{since}'
    UNION ALL
    SELECT date, time, anonymous_user_id, CAST(user_id AS VARCHAR), country_code, country_name,
           play_session_id, channel, game, app_version, app_build, event, web_url, entry_point, _params
    FROM {third_table} WHERE date >= DATE '{third_floor}' AND date >= DATE '{since}'
    UNION ALL
    SELECT date, time, global_user_id, CAST(user_id AS VARCHAR), country_code, country_name,
           play_session_id, channel, game, app_version, app_build, event, web_url, entry_point, _params
    FROM topic4_events WHERE date >= DATE '{floor}' AND date >= DATE '{since}'
    UNION ALL
    SELECT date, time, global_user_id, CAST(user_id AS VARCHAR), country_code, country_name,
           play_session_id, channel, game, app_version, app_build, event, web_url, facebook_entrypoint, _params
    FROM topic5_events WHERE date >= DATE '{floor}' AND date >= DATE '{since}'
)
SELECT
    md5(coalesce(play_session_id, '') || '-' || coalesce(channel, '')) AS id,
    date, time, global_user_id, user_id, country_code, country_name, play_session_id, channel, game,
    app_version, app_build, event, web_url, entry_point,
    CASE WHEN regexp_matches(event, 'ab_') THEN regexp_extract(event, '(?s)ab_(.*)', 1) END AS ab_test,
    CASE WHEN regexp_matches(_params, '"' || regexp_escape(event) || '":"[^"]*"')
         THEN regexp_extract(_params, '"' || regexp_escape(event) || '":"([^"]*)"', 1) END AS ab_group
FROM readings
