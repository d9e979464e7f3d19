SELECT encounter_id, encounter_type, if(is_clinical, 10, 1) AS sort_index FROM $flag_clinical
