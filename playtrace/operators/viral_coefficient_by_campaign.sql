-- Per campaign: labelled creators, users they brought in, and users reached per creator.
SELECT campaign_name, CAST(count(DISTINCT session_creator) AS BIGINT) AS creators,
       CAST(count(DISTINCT CASE WHEN user_id <> session_creator THEN user_id END) AS BIGINT) AS reached_users,
       count(DISTINCT CASE WHEN user_id <> session_creator THEN user_id END) / count(DISTINCT session_creator) AS k_factor
FROM campaign_matches GROUP BY 1
