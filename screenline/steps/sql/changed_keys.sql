SELECT DISTINCT person_id FROM flat_obs WHERE max_date_created > $logged_watermark
