SELECT encounter_id, person_id, location_id, encounter_type, encounter_datetime FROM $clinical
