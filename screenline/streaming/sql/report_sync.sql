WITH merged AS $upsert_encounters
SELECT * FROM (WITH flat_obs AS (FROM merged) FROM $visit_view)
