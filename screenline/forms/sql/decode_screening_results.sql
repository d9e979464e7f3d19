SELECT encounter_id, person_id, reasons_for_current_visit, hiv_status, via_or_via_vili_test_result,
    hpv_type, pap_smear_test_result, treatment_method, follow_up_plan, screening_method, gravida,
    parity, screening_rtc_date
FROM flat_obs JOIN $current_fields USING (encounter_id)
WHERE encounter_type = 69
