-- Timeline rows with their neighbours, given each encounter's `rtc_date` in `fields`.
WITH events AS (
    SELECT t.*, f.rtc_date
    FROM $order_timeline t LEFT JOIN fields f ON t.encounter_id = f.encounter_id
), clinic AS (SELECT * FROM events WHERE is_clinical)
SELECT e.is_clinical, e.encounter_id, e.person_id,
    p.event_datetime AS prev_encounter_datetime, n.event_datetime AS next_encounter_datetime,
    p.encounter_type AS prev_encounter_type, n.encounter_type AS next_encounter_type,
    pc.event_datetime AS prev_clinical_datetime, nc.event_datetime AS next_clinical_datetime,
    pc.location_id AS prev_clinical_location_id, nc.location_id AS next_clinical_location_id,
    pc.rtc_date AS prev_clinical_rtc_date, nc.rtc_date AS next_clinical_rtc_date
FROM events e
LEFT JOIN events p ON p.person_id = e.person_id AND p.seq = e.seq - 1
LEFT JOIN events n ON n.person_id = e.person_id AND n.seq = e.seq + 1
ASOF LEFT JOIN clinic pc ON pc.person_id = e.person_id AND pc.seq < e.seq
ASOF LEFT JOIN clinic nc ON nc.person_id = e.person_id AND nc.seq > e.seq
