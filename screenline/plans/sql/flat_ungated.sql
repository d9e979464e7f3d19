WITH fields AS $ungated_fields
SELECT person_id, encounter_id, encounter_type, encounter_datetime, visit_id, location_id,
    location_uuid, uuid, age, viral_load, decoded, COLUMNS('^(prev|next)_')
FROM $compact_report JOIN (SELECT encounter_id, viral_load FROM fields) USING (encounter_id)
