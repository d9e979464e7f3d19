WITH records AS (
    SELECT person_id, group_id, person_id IN (SELECT person_id FROM $shared_person_records) AS shared
    FROM $linked_patient_records WHERE person_id NOT IN $test_persons
), owners AS (
    SELECT person_id, shared,
        if(shared, person_id, min(person_id) OVER (PARTITION BY group_id, shared)) AS owner_id
    FROM records
), moved_forms AS (
    SELECT o.* REPLACE (owner_id AS person_id), o.person_id AS source_person_id, shared
    FROM flat_obs o JOIN owners USING (person_id) ANTI JOIN $duplicate_encounters USING (encounter_id)
), moved_labs AS (
    SELECT l.* REPLACE (owner_id AS person_id)
    FROM flat_lab_obs l JOIN owners USING (person_id)
    ANTI JOIN $duplicate_lab_results USING (encounter_id)
)
SELECT encounter_id, v.person_id, source_person_id, shared, v.location_id, v.encounter_datetime,
    via_result,
    if(shared, NULL, prev_encounter_datetime) AS prev_encounter_datetime,
    if(shared, NULL, next_encounter_datetime) AS next_encounter_datetime,
    if(shared, NULL, prev_clinical_datetime) AS prev_clinical_datetime,
    if(shared, NULL, next_clinical_datetime) AS next_clinical_datetime
FROM (WITH flat_obs AS (FROM moved_forms), flat_lab_obs AS (FROM moved_labs) FROM $visit_view) v
JOIN moved_forms USING (encounter_id)
