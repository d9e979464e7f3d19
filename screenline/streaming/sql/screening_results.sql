SELECT encounter_id, person_id, encounter_datetime, location_uuid, age AS encounter_age, via_result,
    hiv_status, treated, return_date
FROM $screenings
