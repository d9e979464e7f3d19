SELECT max(max_date_created) AS source_watermark FROM flat_obs
