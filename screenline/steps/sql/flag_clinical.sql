SELECT encounter_id, encounter_type, encounter_type IN (69, 70, 147) AS is_clinical FROM flat_obs
