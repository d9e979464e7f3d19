WITH fields AS $current_fields SELECT * FROM $compact_report
