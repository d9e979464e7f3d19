WITH v AS $visits, cases AS (
    SELECT person_id, birthdate, arg_min(encounter_id, turn) AS encounter_id,
        arg_min(location_id, turn) AS location_id,
        arg_min(coalesce(as_time::DATE, day), turn) AS diagnosed_on,
        arg_min(stage, turn) AS first_stage, count(*) AS reports
    FROM v LEFT JOIN (FROM $answers WHERE concept = '9728') USING (encounter_id)
    WHERE stage IS NOT NULL OR biopsy_grade = 'cancer'
    GROUP BY person_id, birthdate
)
SELECT person_id, encounter_id, location_id, diagnosed_on,
    CASE WHEN diagnosed_on >= birthdate THEN
        (strftime(diagnosed_on, '%Y%m%d')::INT - strftime(birthdate, '%Y%m%d')::INT) // 10000
    END AS age_at_diagnosis,
    first_stage, reports, (
        SELECT count(*) FROM v
        WHERE v.person_id = cases.person_id AND encounter_type = 69 AND day < diagnosed_on
    ) AS earlier_screenings
FROM cases
