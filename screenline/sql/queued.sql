-- The persons in the build queue.
SELECT DISTINCT person_id FROM build_queue WHERE person_id IS NOT NULL
