SELECT encounter_id, concept, first_text AS raw_text,
    CASE WHEN first_text = '' THEN 'empty'
        WHEN concept IN ('5624', '1053') AND regexp_full_match(first_text, '-?\d+(\.\d+)?')
            THEN 'out_of_range'
        ELSE 'malformed'
    END AS reason
FROM $answers JOIN $clinical USING (encounter_id)
WHERE CASE
    WHEN encounter_type = 69 AND concept IN ('5624', '1053')
        THEN TRY_CAST(as_number AS TINYINT) IS NULL
    WHEN concept = '5096' OR encounter_type = 69 AND concept IN ('7029', '1836', '5596')
        OR encounter_type = 147 AND concept IN ('10060', '9728', '10061', '9706')
        THEN as_time IS NULL
END
