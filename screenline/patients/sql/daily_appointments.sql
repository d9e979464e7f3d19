WITH v AS $visits
SELECT b.location_id, b.return_date AS appointment_day, count(DISTINCT b.person_id) AS booked,
    count(DISTINCT s.person_id) FILTER (s.location_id = b.location_id) AS attended,
    count(DISTINCT s.person_id) - attended AS attended_elsewhere
FROM v b LEFT JOIN v s ON s.person_id = b.person_id AND s.day = b.return_date
WHERE b.encounter_type = 69 AND b.return_date > b.day
GROUP BY b.location_id, b.return_date
