SELECT encounter_id, concept, as_time AS obs_time,
    (encounter_datetime::DATE - as_time::DATE)::INT AS days_old
FROM (SELECT *, unnest(['7381', '7423', '7426', '7400', '856']) AS concept FROM $clinical)
LEFT JOIN $answer_times USING (encounter_id, concept)
WHERE contains(obs, '!!' || concept || '=')
