WITH RECURSIVE areas (head, member) AS (
    SELECT location_id, location_id FROM locations
    UNION
    SELECT head, location_id FROM areas JOIN locations ON parent_location_id = member
)
SELECT head AS location_id, count(DISTINCT member) AS area_locations,
    count(encounter_id) FILTER (member = head) AS own_screenings,
    count(encounter_id) AS area_screenings, count(*) FILTER (abnormal) AS area_abnormal,
    count(DISTINCT person_id) AS area_patients
FROM areas LEFT JOIN $screenings s ON s.location_id = member
GROUP BY head
