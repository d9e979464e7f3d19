SELECT * FROM $union_timeline WHERE person_id IN $queued
