-- Users that a creator's ads brought into social sessions: each interaction is listed under every measure it counts for,
-- and the measures become columns.
WITH ads AS (
    SELECT DISTINCT user_id AS session_creator, country_code, campaign_name, adset_id, ad_id, ad_name
    FROM campaign_users WHERE campaign_name IS NOT NULL
), counted AS (
    SELECT
        date_interaction, country_code, game, session_creator, social_session_id, campaign_name, adset_id, ad_id,
        ad_name, user_id,
        unnest(['total_social_retarget', 'd' || session_age || '_social_retarget']
               || CASE WHEN acquisition_date = date_interaction
                       THEN ['total_social_installs_new', 'total_users_age' || session_age] ELSE [] END) AS measure
    FROM social_session_interactions JOIN ads USING (session_creator, country_code)
)
SELECT * FROM (
    PIVOT counted
    ON measure IN (
        'total_social_installs_new', 'total_users_age0', 'total_users_age1', 'total_users_age2', 'total_users_age3',
        'total_users_age4', 'total_users_age5', 'total_users_age6', 'total_users_age7', 'total_social_retarget',
        'd0_social_retarget', 'd1_social_retarget', 'd2_social_retarget', 'd3_social_retarget', 'd4_social_retarget',
        'd5_social_retarget', 'd6_social_retarget', 'd7_social_retarget')
    USING count(DISTINCT user_id)
    GROUP BY date_interaction, country_code, game, session_creator, social_session_id, campaign_name, adset_id, ad_id,
             ad_name)
