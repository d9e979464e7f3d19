WITH v AS (SELECT * FROM $visits WHERE day <= DATE '2024-06-15')
SELECT encounter_id, person_id, return_date, returned_on,
    (returned_on - return_date)::INT AS days_late,
    CASE WHEN days_late < -7 THEN 'early' WHEN days_late <= 7 THEN 'on_time'
        WHEN days_late <= 90 THEN 'late' WHEN days_late > 90 THEN 'very_late'
        WHEN death_date IS NOT NULL THEN 'died' WHEN DATE '2024-06-15' - return_date > 90 THEN 'lost'
        ELSE 'pending'
    END AS outcome
FROM (
    SELECT *,
        (SELECT min(n.day) FROM v n WHERE n.person_id = v.person_id AND n.day > v.day) AS returned_on
    FROM v
    WHERE return_date > day
)
