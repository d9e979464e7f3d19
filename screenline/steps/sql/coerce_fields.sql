SELECT encounter_id, COLUMNS(
    lambda name: name IN ('gravida', 'parity') OR contains(name, '_date') AND name <> 'rtc_date'
)
FROM $current_fields SEMI JOIN $clinical USING (encounter_id)
