-- Encounters on the programme's three forms.
SELECT * FROM flat_obs WHERE encounter_type IN (69, 70, 147)
