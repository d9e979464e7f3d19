WITH s AS $screenings
SELECT a.encounter_id, a.person_id, a.via_result, t.encounter_id AS treatment_encounter_id,
    (t.day - a.day)::INT AS days_to_treatment, t.location_id = a.location_id AS same_location
FROM s a LEFT JOIN (FROM s WHERE treated) t ON t.person_id = a.person_id AND t.day >= a.day
WHERE a.abnormal
QUALIFY row_number() OVER (PARTITION BY a.encounter_id ORDER BY t.turn <> a.turn, t.turn) = 1
