SELECT encounter_id, concept, first_text AS raw_text, as_unsigned AS unsigned_value,
    TRY_CAST(as_number AS BIGINT) AS strict_value
FROM $answers
WHERE concept IN ('5624', '1053', '856') AND any_numeric
