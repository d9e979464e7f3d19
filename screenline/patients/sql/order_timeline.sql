SELECT person_id,
    row_number() OVER (
        PARTITION BY person_id
        ORDER BY encounter_datetime::DATE, sort_index, encounter_datetime, encounter_id
    ) AS seq,
    encounter_id, encounter_datetime AS event_datetime, encounter_type, visit_id, location_id,
    is_clinical, sort_index
FROM $union_timeline SEMI JOIN $patients USING (person_id)
