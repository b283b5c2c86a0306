-- Every conformed event once, with six properties of its (session, channel) id.
SELECT e.*, p.acquisition_date AS session_acquisition_date, p.acquisition_time AS session_acquisition_time,
       p.first_user_id AS session_first_user_id, p.first_entry_point AS session_first_entry_point,
       p.ab_test AS session_ab_test, p.ab_group AS session_ab_group
FROM conformed_events AS e
LEFT JOIN play_session_properties AS p ON e.id = p.id
