SELECT person_id, count(*) FILTER (encounter_type = 69) AS screenings,
    count(*) FILTER (encounter_type = 70) AS colposcopies,
    count(*) FILTER (encounter_type = 147) AS pathology_reports,
    min(encounter_datetime) AS first_seen, max(encounter_datetime) AS last_seen,
    arg_max(location_id, turn) AS last_location_id, arg_max_null(return_date, turn) AS return_date,
    arg_max(via_result, turn) AS last_via_result, arg_max(hiv_status, turn) AS last_hiv_status,
    max(via_result) AS worst_via_result, max(day) FILTER (treated) AS last_treated_on
FROM $visits
GROUP BY person_id
