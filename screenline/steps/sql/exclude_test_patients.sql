SELECT person_id FROM $queued WHERE person_id NOT IN $test_persons
