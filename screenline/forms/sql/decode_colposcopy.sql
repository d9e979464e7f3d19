SELECT encounter_id, person_id, dysp_visit_type, dysp_history, dysp_satisfactory_colposcopy,
    dysp_cervical_lesion_size, dysp_past_biopsy_result, dysp_visual_impression_cervix,
    dysp_colposcopy_findings, dysp_procedure_done, dysp_management_plan, dysp_rtc_date
FROM flat_obs JOIN $current_fields USING (encounter_id)
WHERE encounter_type = 70
