WITH fields AS $draft_fields SELECT * FROM $compact_report
