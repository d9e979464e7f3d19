SELECT encounter_id, location_id, uuid AS location_uuid
FROM $clinical JOIN locations USING (location_id)
