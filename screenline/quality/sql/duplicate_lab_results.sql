SELECT encounter_id, person_id, min(encounter_id) OVER copies AS kept_encounter_id,
    count(*) OVER copies AS group_size
FROM flat_lab_obs
WHERE obs <> ''
WINDOW copies AS (PARTITION BY person_id, test_datetime::DATE, obs)
QUALIFY encounter_id <> kept_encounter_id
