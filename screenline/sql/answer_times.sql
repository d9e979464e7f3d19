-- Per encounter and concept, when it was observed.
WITH stamps AS (SELECT encounter_id, obs_datetimes AS obs FROM flat_obs)
SELECT * FROM (WITH flat_obs AS (FROM stamps) SELECT * FROM $answers)
