SELECT encounter_id, location_id, result AS via_result,
    (row_number() OVER (stratum ORDER BY sha256(encounter_id::VARCHAR)))::INT AS draw_no,
    count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 5) AS weight
FROM (SELECT *, coalesce(via_result, 0) AS result FROM $screenings)
WINDOW stratum AS (PARTITION BY location_id, result)
QUALIFY draw_no <= 5
