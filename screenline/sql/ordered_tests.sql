-- One row per order and different test.
SELECT DISTINCT * FROM (
    SELECT encounter_id, person_id, max_date_created, unnest(string_split(orders, ' ## ')) AS test
    FROM flat_orders
)
WHERE test <> ''
