WITH v AS (
    SELECT * FROM $visits WHERE day <= DATE '2024-06-15' AND death_date IS NULL AND date_voided IS NULL
), untreated AS (
    SELECT a.person_id FROM v a
    WHERE abnormal
        AND NOT EXISTS (FROM v t WHERE t.person_id = a.person_id AND t.treated AND t.day >= a.day)
)
SELECT *, row_number() OVER (
    PARTITION BY location_id ORDER BY untreated_abnormal DESC, days_overdue DESC, person_id
) AS call_order
FROM (
    SELECT person_id, location_id, encounter_id AS last_encounter_id, return_date,
        (DATE '2024-06-15' - return_date)::INT AS days_overdue,
        person_id IN (FROM untreated) AS untreated_abnormal
    FROM v
    QUALIFY turn = max(turn) OVER (PARTITION BY person_id)
)
WHERE days_overdue > 30
