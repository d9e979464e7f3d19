SELECT encounter_id, person_id, NULL::BIGINT AS location_id, encounter_type,
    test_datetime AS encounter_datetime, NULL::BIGINT AS visit_id, false AS is_clinical,
    1 AS sort_index
FROM flat_lab_obs
