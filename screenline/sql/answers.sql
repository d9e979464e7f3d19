-- Per encounter and concept: its values, and the first one read as each type.
SELECT *,
    CASE WHEN regexp_full_match(first_text, '-?[0-9]+(\.[0-9]+)?') THEN
        (TRY_CAST(regexp_extract(first_text, '[0-9]+') AS HUGEINT)
            + regexp_matches(first_text, '\.[5-9]')::INT) * if(first_text LIKE '-%', -1, 1)
    END AS as_number,
    TRY_CAST(regexp_extract(first_text, '^[0-9]+') AS BIGINT) AS as_unsigned,
    CASE WHEN regexp_full_match(first_text, '[1-9]\d{3}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
        THEN TRY_CAST(first_text AS TIMESTAMP)
    END AS as_time
FROM (
    SELECT encounter_id, concept, arg_min(value, pos) AS first_text,
        string_agg(value, ' ## ' ORDER BY pos) AS all_text, count(*)::INT AS value_count,
        bool_or(regexp_matches(value, '^[0-9]')) AS any_numeric
    FROM $tokens
    GROUP BY ALL
)
