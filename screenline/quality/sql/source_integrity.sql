WITH checks (checked_column, parent) AS (VALUES
    ('flat_obs.person_id', 'person'), ('flat_lab_obs.person_id', 'person'),
    ('flat_orders.person_id', 'person'), ('encounter.patient_id', 'person'),
    ('person_attribute.person_id', 'person'), ('build_queue.person_id', 'person'),
    ('flat_obs.location_id', 'locations'), ('flat_obs.encounter_id', 'encounter'),
    ('flat_orders.encounter_id', 'flat_obs')
), used (checked_column, id) AS (
    SELECT 'flat_obs.person_id', person_id FROM flat_obs
    UNION ALL SELECT 'flat_lab_obs.person_id', person_id FROM flat_lab_obs
    UNION ALL SELECT 'flat_orders.person_id', person_id FROM flat_orders
    UNION ALL SELECT 'encounter.patient_id', patient_id FROM encounter
    UNION ALL SELECT 'person_attribute.person_id', person_id FROM person_attribute
    UNION ALL SELECT 'build_queue.person_id', person_id FROM build_queue
    UNION ALL SELECT 'flat_obs.location_id', location_id FROM flat_obs
    UNION ALL SELECT 'flat_obs.encounter_id', encounter_id FROM flat_obs
    UNION ALL SELECT 'flat_orders.encounter_id', encounter_id FROM flat_orders
), known (parent, id) AS (
    SELECT 'person', person_id FROM person
    UNION ALL SELECT 'locations', location_id FROM locations
    UNION ALL SELECT 'encounter', encounter_id FROM encounter
    UNION ALL SELECT 'flat_obs', encounter_id FROM flat_obs
)
SELECT c.checked_column, count(u.checked_column) AS total_rows, total_rows - count(u.id) AS null_rows,
    count(u.id) FILTER (k.id IS NULL) AS orphan_rows,
    count(DISTINCT u.id) FILTER (k.id IS NULL) AS orphan_ids
FROM checks c
LEFT JOIN used u ON u.checked_column = c.checked_column
LEFT JOIN known k ON k.parent = c.parent AND k.id = u.id
GROUP BY c.checked_column
