-- Per instance date and game: instances matched by country, lost to NULL or another country, or sessionless.
WITH flagged AS (
    SELECT i.date, i.game, i.country_code,
           EXISTS (SELECT 1 FROM social_session_creators AS c WHERE c.social_session_id = i.social_session_id
                   AND c.game = i.game AND c.country_code = i.country_code) AS matched,
           EXISTS (SELECT 1 FROM social_session_creators AS c WHERE c.social_session_id = i.social_session_id
                   AND c.game = i.game) AS has_creator
    FROM social_session_instances AS i
)
SELECT date, game, CAST(count(*) AS BIGINT) AS instances,
       CAST(sum(CASE WHEN matched THEN 1 ELSE 0 END) AS BIGINT) AS matched,
       CAST(sum(CASE WHEN country_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_country,
       CAST(sum(CASE WHEN NOT matched AND country_code IS NOT NULL AND has_creator THEN 1 ELSE 0 END) AS BIGINT)
           AS other_country,
       CAST(sum(CASE WHEN NOT matched AND country_code IS NOT NULL AND NOT has_creator THEN 1 ELSE 0 END) AS BIGINT)
           AS no_creator
FROM flagged GROUP BY 1, 2
