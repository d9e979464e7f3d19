SELECT table_name, count(*) AS log_rows, max(date_updated) AS watermark
FROM (
    SELECT table_name, date_updated FROM flat_log
    UNION ALL SELECT 'flat_current', max(max_date_created) FROM flat_obs
)
GROUP BY table_name
