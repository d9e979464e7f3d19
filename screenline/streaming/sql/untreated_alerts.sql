WITH v AS $visits
SELECT encounter_id, person_id, location_id, via_result, day + 90 AS deadline
FROM v a
WHERE abnormal AND day + 90 < DATE '2024-06-15' AND NOT EXISTS (
    FROM v f
    WHERE f.person_id = a.person_id AND (f.encounter_type <> 69 OR f.treated)
        AND f.day BETWEEN a.day AND a.day + 90
)
