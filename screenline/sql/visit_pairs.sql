-- Each reportable encounter with the patient's next one.
WITH v AS $visits
SELECT a.person_id, a.abnormal, a.encounter_type AS from_type, b.encounter_type AS to_type,
    a.location_id AS from_location_id, b.location_id AS to_location_id, (b.day - a.day)::INT AS days
FROM v a ASOF LEFT JOIN v b ON a.person_id = b.person_id AND a.turn < b.turn
