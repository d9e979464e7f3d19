SELECT encounter_id, encounter_type, first_text
FROM flat_obs LEFT JOIN (FROM $answers WHERE concept = '7222') USING (encounter_id)
