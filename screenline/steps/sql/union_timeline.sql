SELECT encounter_id, person_id, location_id, encounter_type, encounter_datetime, visit_id,
    true AS is_clinical, 10 AS sort_index
FROM $clinical
UNION ALL
SELECT * FROM $scan_labs
