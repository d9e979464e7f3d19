SELECT is_clinical, encounter_id, person_id, prev_clinical_datetime FROM $timeline_neighbours
