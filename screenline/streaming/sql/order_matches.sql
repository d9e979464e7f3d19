SELECT o.encounter_id, test, o.person_id, l.encounter_id AS lab_encounter_id,
    l.max_date_created AS result_entered_at
FROM $ordered_tests o
LEFT JOIN $lab_answers l ON l.person_id = o.person_id AND concept = test
    AND l.max_date_created BETWEEN o.max_date_created AND o.max_date_created + INTERVAL 1440 HOUR
QUALIFY row_number() OVER (
    PARTITION BY o.encounter_id, test ORDER BY l.max_date_created, l.encounter_id
) = 1
