SELECT person_id, count(*) AS screenings, arg_max(via_result, turn) AS last_via_result,
    max(day) FILTER (via_result IS NOT NULL) AS last_via_day,
    max(day) FILTER (treated) AS last_treated_on,
    CASE WHEN last_via_result IS NULL THEN 'no_result' WHEN last_via_result = 1 THEN 'negative'
        WHEN last_treated_on >= last_via_day THEN 'treated' ELSE 'needs_care'
    END AS status
FROM $screenings
GROUP BY person_id
