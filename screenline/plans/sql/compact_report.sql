-- The compact view of a report table, given a profile's `fields`.
SELECT v.person_id, encounter_id, v.encounter_type, v.encounter_datetime, v.visit_id, v.location_id,
    v.location_uuid, v.location_uuid AS uuid, a.report_age AS age, f.decoded,
    n.* EXCLUDE (is_clinical, encounter_id, person_id)
FROM $visits v
JOIN $derive_age a USING (encounter_id)
JOIN fields f USING (encounter_id)
JOIN (SELECT * FROM $linked_timeline WHERE is_clinical) n USING (encounter_id)
