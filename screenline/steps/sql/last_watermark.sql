SELECT $logged_watermark AS last_watermark, count(*) AS rows_covered
FROM flat_obs
WHERE max_date_created <= $logged_watermark
