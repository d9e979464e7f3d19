SELECT encounter_id, cur_visit_type, reasons_for_current_visit, menstruation_status, pregnancy_status,
    reason_not_pregnant, hiv_status, prior_via_done, prior_via_result, via_or_via_vili_test_result,
    COLUMNS('^visual_impression_'), hpv_test_result, hpv_type, pap_smear_test_result,
    procedures_done_this_visit, treatment_method, leep_status, cryotherapy_status,
    thermocoagulation_status, follow_up_plan
FROM flat_obs JOIN $current_fields USING (encounter_id)
WHERE encounter_type = 69
