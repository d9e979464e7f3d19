SELECT is_clinical, encounter_id, person_id, COLUMNS('^prev_encounter_') FROM $timeline_neighbours
