SELECT v.encounter_id, test, v.person_id, l.encounter_id AS lab_encounter_id,
    first_text AS result_text, (test_datetime::DATE - day)::INT AS days_to_result
FROM $visits v
JOIN $ordered_tests t ON t.encounter_id = v.encounter_id
LEFT JOIN $lab_answers l
    ON l.person_id = v.person_id AND concept = test AND test_datetime::DATE BETWEEN day AND day + 60
QUALIFY row_number() OVER (PARTITION BY v.encounter_id, test ORDER BY test_datetime, l.encounter_id) = 1
