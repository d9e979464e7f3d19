WITH s AS $screenings
SELECT t.person_id, treated_on, c.encounter_id AS check_encounter_id,
    (c.day - treated_on)::INT AS days_to_check,
    CASE WHEN via_result = 1 THEN 'cleared' WHEN via_result > 1 THEN 'recurred'
        WHEN DATE '2024-06-15' - treated_on > 540 THEN 'missed' ELSE 'awaited'
    END AS outcome
FROM (SELECT person_id, min(day) AS treated_on FROM s WHERE treated GROUP BY ALL) t
LEFT JOIN (FROM s WHERE via_result IS NOT NULL) c
    ON c.person_id = t.person_id AND c.day BETWEEN treated_on + 90 AND treated_on + 540
QUALIFY row_number() OVER (PARTITION BY t.person_id ORDER BY c.turn) = 1
