SELECT encounter_id, person_id, location_id,
    person_id IN $test_persons AS test_patient,
    p.person_id IS NULL AS unknown_person,
    location_id IS NULL AS missing_location,
    location_id IS NOT NULL AND l.uuid IS NULL AS unknown_location,
    CASE WHEN person_id IN $test_persons THEN 'test_patient' WHEN unknown_person THEN 'unknown_person'
        WHEN missing_location THEN 'missing_location' ELSE 'unknown_location'
    END AS reason
FROM $clinical LEFT JOIN person p USING (person_id) LEFT JOIN locations l USING (location_id)
WHERE encounter_id NOT IN (SELECT encounter_id FROM $visits)
