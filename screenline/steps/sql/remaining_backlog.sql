SELECT person_id FROM $queued QUALIFY ntile(4) OVER (ORDER BY person_id) > 1
