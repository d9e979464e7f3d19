-- The columns of the current report table that show what a refresh did.
SELECT encounter_id, v.person_id, location_id, encounter_datetime, via_result,
    prev_encounter_datetime, next_encounter_datetime, prev_clinical_datetime, next_clinical_datetime
FROM $visits v JOIN (SELECT * FROM $timeline_neighbours WHERE is_clinical) USING (encounter_id)
