SELECT encounter_id, concept, first_text, all_text, value_count
FROM $answers JOIN $clinical USING (encounter_id)
