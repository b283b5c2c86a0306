-- Per day and game: sessions open at some time, the most open at one instant, and the first such instant.
WITH spans AS (
    SELECT play_session_id, arg_min(game, (time, game)) AS game, min(time) AS opens, max(time) AS closes
    FROM conformed_events WHERE play_session_id IS NOT NULL GROUP BY 1
), days AS (
    SELECT *, CAST(unnest(generate_series(date_trunc('day', opens), closes, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
), instants AS (
    SELECT DISTINCT date, game, greatest(opens, CAST(date AS TIMESTAMPTZ)) AS instant FROM days
), counts AS (
    SELECT i.date, i.game, i.instant, count(*) AS n
    FROM instants i JOIN days d ON d.date = i.date AND d.game IS NOT DISTINCT FROM i.game AND i.instant BETWEEN d.opens AND d.closes
    GROUP BY ALL
), totals AS (
    SELECT date, game, count(*) AS sessions FROM days GROUP BY ALL
)
SELECT t.date, t.game, t.sessions, max(n) AS peak_sessions, arg_min(instant, (-n, instant)) AS peak_time
FROM totals t JOIN counts c ON c.date = t.date AND c.game IS NOT DISTINCT FROM t.game
GROUP BY ALL
