SELECT encounter_id, encounter_type, coalesce(obs, '') LIKE '%!!9434=703!!%' AS found FROM flat_obs
