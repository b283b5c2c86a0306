-- Per day, game and campaign: creators, sessions, reached and new users, each user once per campaign.
SELECT date_interaction, game, campaign_name,
       CAST(count(DISTINCT session_creator) AS BIGINT) AS creators,
       CAST(count(DISTINCT social_session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS reached_users,
       CAST(count(DISTINCT CASE WHEN acquisition_date = date_interaction THEN user_id END) AS BIGINT) AS new_users
FROM campaign_matches GROUP BY 1, 2, 3
