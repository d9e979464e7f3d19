-- Per lab row and test, its values.
SELECT * FROM flat_lab_obs
JOIN (WITH flat_obs AS (FROM flat_lab_obs) SELECT * FROM $answers) USING (encounter_id)
