SELECT is_clinical, encounter_id, person_id, prev_clinical_location_id FROM $timeline_neighbours
