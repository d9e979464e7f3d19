-- The stamps of all six change feeds.
SELECT patient_id AS person_id, date_changed AS stamp, 'encounter' AS feed FROM encounter
UNION ALL SELECT person_id, max_date_created, 'obs' FROM flat_obs
UNION ALL SELECT person_id, max_date_created, 'lab' FROM flat_lab_obs
UNION ALL SELECT person_id, max_date_created, 'order' FROM flat_orders
UNION ALL SELECT person_id, date_voided, 'void' FROM person
UNION ALL SELECT person_id, date_changed, 'person' FROM person
