SELECT 'person' AS table_name, count(*) AS total_rows, count(DISTINCT person_id) AS distinct_keys
FROM person
UNION ALL SELECT 'locations', count(*), count(DISTINCT location_id) FROM locations
UNION ALL SELECT 'person_attribute', count(*), count(DISTINCT person_id) FROM person_attribute
UNION ALL SELECT 'flat_orders', count(*), count(DISTINCT encounter_id) FROM flat_orders
UNION ALL SELECT 'encounter', count(*), count(DISTINCT encounter_id) FROM encounter
