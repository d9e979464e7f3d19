SELECT person_id, count(*) AS encounters,
    (count(DISTINCT day) FILTER (places > 1))::INT AS days_in_several_places,
    min(day) AS first_seen, max(day) AS last_seen
FROM (
    SELECT person_id, encounter_datetime::DATE AS day,
        count(DISTINCT location_id) OVER (PARTITION BY person_id, day, encounter_type) AS places
    FROM $clinical
)
GROUP BY person_id
HAVING days_in_several_places >= 3
