-- Paths of up to three events that at least 5% of a game's sessions follow before any purchase.
WITH sessions AS (
    SELECT play_session_id, arg_min(game, (time, game)) AS game, min(time) FILTER (event = 'iap_request_payment_success') AS bought
    FROM conformed_events WHERE play_session_id IS NOT NULL GROUP BY 1
), steps AS (
    SELECT DISTINCT play_session_id, event, time FROM conformed_events JOIN sessions USING (play_session_id)
    WHERE event IS NOT NULL AND (bought IS NULL OR time < bought)
), paths AS (
    SELECT play_session_id, event AS path FROM steps
    UNION
    SELECT a.play_session_id, a.event || ' > ' || b.event
    FROM steps a JOIN steps b ON b.play_session_id = a.play_session_id AND b.time > a.time
    UNION
    SELECT a.play_session_id, a.event || ' > ' || b.event || ' > ' || c.event
    FROM steps a JOIN steps b ON b.play_session_id = a.play_session_id AND b.time > a.time
                 JOIN steps c ON c.play_session_id = a.play_session_id AND c.time > b.time
), totals AS (
    SELECT game, count(*) AS n FROM sessions GROUP BY game
)
SELECT s.game, path, count(*) AS sessions, count(bought) AS purchasing_sessions, count(*) / any_value(n) AS support,
       count(bought) / count(*) AS purchase_rate
FROM paths JOIN sessions s USING (play_session_id) JOIN totals t ON t.game IS NOT DISTINCT FROM s.game
GROUP BY s.game, path HAVING 100 * count(*) >= 5 * any_value(n)
