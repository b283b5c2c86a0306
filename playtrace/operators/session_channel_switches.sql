-- Per acquisition day and game: sessions, sessions on several channels, and the extra rows they add.
WITH per AS (
    SELECT play_session_id, acquisition_date AS date, first_game AS game, count(*) AS ids
    FROM play_session_properties WHERE play_session_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT date, game, CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(CASE WHEN ids > 1 THEN 1 ELSE 0 END) AS BIGINT) AS switching_sessions,
       CAST(sum(ids) - count(*) AS BIGINT) AS extra_rows
FROM per GROUP BY 1, 2
