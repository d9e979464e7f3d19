WITH fields AS $current_fields
SELECT person_id, encounter_id, encounter_type, encounter_datetime, visit_id, location_id,
    location_uuid, uuid, age, f.* EXCLUDE (encounter_id, decoded, rtc_date),
    COLUMNS('^(prev|next)_.*') AS '\0_cervical_cancer_screening'
FROM $compact_report JOIN fields f USING (encounter_id)
