SELECT is_clinical, encounter_id, person_id, next_clinical_rtc_date FROM $timeline_neighbours
