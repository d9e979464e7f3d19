SELECT field_name, encounter_year, count(*) AS encounters, count(*) FILTER (is_filled) AS filled,
    filled / encounters AS filled_share
FROM (
    UNPIVOT (
        SELECT encounter_type, year(day)::INT AS encounter_year,
            COLUMNS(f.* EXCLUDE (encounter_id, decoded, rtc_date)) IS NOT NULL
        FROM $visits v JOIN $current_fields f ON f.encounter_id = v.encounter_id
    ) ON COLUMNS(* EXCLUDE (encounter_type, encounter_year)) INTO NAME field_name VALUE is_filled
)
WHERE encounter_type = CASE field_name[:5] WHEN 'dysp_' THEN 70 WHEN 'gynp_' THEN 147 ELSE 69 END
GROUP BY field_name, encounter_year
