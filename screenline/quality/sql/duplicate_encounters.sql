SELECT encounter_id, person_id, min(encounter_id) OVER copies AS kept_encounter_id,
    count(*) OVER copies AS group_size
FROM $clinical
WHERE obs <> ''
WINDOW copies AS (PARTITION BY person_id, encounter_type, encounter_datetime::DATE, location_id, obs)
QUALIFY encounter_id <> kept_encounter_id
