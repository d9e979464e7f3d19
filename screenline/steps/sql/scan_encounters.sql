SELECT * EXCLUDE (max_date_created) FROM flat_obs
