WITH fields AS $by_form_fields SELECT * FROM $compact_report
