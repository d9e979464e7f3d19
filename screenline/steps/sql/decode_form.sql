SELECT encounter_id, COLUMNS('^gynp_')
FROM flat_obs JOIN $current_fields USING (encounter_id)
WHERE encounter_type = 147
