WITH cohort AS (SELECT * FROM $queued WHERE person_id NOT IN $test_persons),
written AS (SELECT * FROM $visits SEMI JOIN cohort USING (person_id))
SELECT (SELECT count(*) FROM $queued) AS persons_queued,
    (SELECT count(*) FROM cohort) AS persons_to_update,
    (SELECT count(*) FROM $clinical SEMI JOIN cohort USING (person_id)) AS encounter_rows,
    (SELECT count(*) FROM flat_lab_obs SEMI JOIN cohort USING (person_id)) AS lab_rows,
    (SELECT count(*) FROM $order_timeline SEMI JOIN cohort USING (person_id)) AS rows_produced,
    (SELECT count(*) FROM written) AS rows_written,
    (SELECT count(DISTINCT person_id) FROM written) AS persons_written
