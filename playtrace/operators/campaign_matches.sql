-- Interactions matched to the creator's distinct campaign labels on creator and country.
SELECT i.*, l.campaign_name, l.adset_id, l.ad_id, l.ad_name
FROM social_session_interactions AS i
JOIN (SELECT DISTINCT cohort, campaign_name, adset_id, ad_id, ad_name, country_code, game, user_id
      FROM campaign_users) AS l
  ON i.session_creator = l.user_id AND i.country_code = l.country_code
WHERE l.campaign_name IS NOT NULL
