SELECT encounter_id, e.person_id, encounter_type, orders, o.person_id IS NOT NULL AS has_order_row,
    (SELECT count(*) FROM $ordered_tests t WHERE t.encounter_id = e.encounter_id)::INT AS tests_ordered
FROM $clinical e LEFT JOIN flat_orders o USING (encounter_id)
