SELECT person_id, bool_or(feed = 'queue') AS pending, bool_or(feed = 'encounter') AS by_encounter,
    bool_or(feed = 'obs') AS by_obs, bool_or(feed = 'lab') AS by_lab,
    bool_or(feed = 'order') AS by_order, bool_or(feed = 'void') AS by_void,
    bool_or(feed = 'person') AS by_person, max(stamp) AS last_change,
    person_id IN $test_persons AS test_patient
FROM (
    SELECT * FROM $change_stamps WHERE stamp > $logged_watermark
    UNION ALL SELECT person_id, NULL, 'queue' FROM sync_queue
)
GROUP BY person_id
