SELECT encounter_id, encounter_type, coalesce(obs, '') LIKE '%!!5096=%' AS found FROM flat_obs
