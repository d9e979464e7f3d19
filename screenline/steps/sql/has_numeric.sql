SELECT encounter_id, encounter_type, coalesce(any_numeric, false) AS found
FROM flat_obs LEFT JOIN (FROM $answers WHERE concept = '856') USING (encounter_id)
