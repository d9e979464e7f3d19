SELECT encounter_id, encounter_type, coalesce(obs, '') LIKE '%!!7484=1115%' AS found FROM flat_obs
