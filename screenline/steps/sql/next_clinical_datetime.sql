SELECT is_clinical, encounter_id, person_id, next_clinical_datetime FROM $timeline_neighbours
