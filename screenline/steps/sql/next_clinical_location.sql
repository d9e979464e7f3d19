SELECT is_clinical, encounter_id, person_id, next_clinical_location_id FROM $timeline_neighbours
