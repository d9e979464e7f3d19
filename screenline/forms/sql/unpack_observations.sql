SELECT encounter_id, pos, person_id, concept, value FROM $tokens JOIN flat_obs USING (encounter_id)
