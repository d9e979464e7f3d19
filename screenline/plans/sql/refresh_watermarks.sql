SELECT table_name, runs, last_watermark,
    (SELECT max(max_date_created) FROM flat_obs) AS source_watermark,
    if(last_watermark IS NULL, NULL, count(encounter_id)) AS rows_behind,
    if(last_watermark IS NULL, NULL, count(DISTINCT person_id)) AS persons_behind
FROM (
    SELECT table_name, count(*) AS runs, max(date_updated) AS last_watermark
    FROM (SELECT DISTINCT * FROM flat_log WHERE table_name IS NOT NULL)
    GROUP BY table_name
)
LEFT JOIN flat_obs ON max_date_created > last_watermark
GROUP BY table_name, runs, last_watermark
