SELECT encounter_id, encounter_type,
    list_position([obs LIKE '%!!9434=' || a || '!!%' FOR a IN [664, 703, 6971]], true)::TINYINT
        AS written,
    if(encounter_type = 69, written, NULL) AS via_result
FROM flat_obs
