SELECT s.encounter_id, s.person_id, l.encounter_id AS lab_encounter_id, as_number::INT AS viral_load,
    (day - test_datetime::DATE)::INT AS days_before
FROM $screenings s
LEFT JOIN (SELECT * FROM $lab_answers WHERE concept = '856' AND TRY_CAST(as_number AS INT) >= 0) l
    ON l.person_id = s.person_id AND test_datetime::DATE BETWEEN day - 365 AND day
WHERE hiv_status = 2
QUALIFY row_number() OVER (
    PARTITION BY s.encounter_id ORDER BY test_datetime DESC, l.encounter_id DESC
) = 1
