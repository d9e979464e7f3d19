SELECT is_clinical, encounter_id, person_id, COLUMNS('^next_encounter_') FROM $timeline_neighbours
