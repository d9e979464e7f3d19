SELECT encounter_id, person_id, gender, birthdate, death_date
FROM $clinical JOIN person USING (person_id)
