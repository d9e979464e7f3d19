-- Records that staff use for training.
SELECT person_id FROM person_attribute
WHERE person_attribute_type_id = 28 AND voided = 0 AND lower(value) = 'true'
