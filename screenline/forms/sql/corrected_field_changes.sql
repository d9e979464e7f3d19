SELECT * FROM (
    SELECT encounter_id,
        unnest(['visual_impression_vulva', 'dysp_visual_impression_vulva', 'gynp_endometrium_result'])
            AS field_name,
        unnest([o.visual_impression_vulva, o.dysp_visual_impression_vulva, o.gynp_endometrium_result])
            AS old_code,
        unnest([n.visual_impression_vulva, n.dysp_visual_impression_vulva, n.gynp_endometrium_result])
            AS new_code
    FROM $visits
    JOIN $current_fields o USING (encounter_id)
    JOIN $current_corrected_fields n USING (encounter_id)
)
WHERE old_code IS DISTINCT FROM new_code
