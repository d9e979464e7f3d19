SELECT encounter_id, max(change_id) AS last_change_id, arg_max(changed_at, change_id) AS changed_at,
    arg_max(deleted, change_id) AS deleted, arg_max(c.person_id, change_id) AS person_id,
    count(DISTINCT change_id) AS versions, count(DISTINCT c.person_id) AS owners
FROM flat_obs_changes c
GROUP BY encounter_id
