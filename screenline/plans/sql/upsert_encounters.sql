SELECT *, 'kept' AS origin FROM flat_obs
WHERE encounter_id NOT IN (SELECT encounter_id FROM flat_obs_changes)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, deleted),
    if(encounter_id IN (SELECT encounter_id FROM flat_obs), 'replaced', 'inserted')
FROM (SELECT DISTINCT ON (encounter_id) * FROM flat_obs_changes ORDER BY change_id DESC)
WHERE NOT deleted
