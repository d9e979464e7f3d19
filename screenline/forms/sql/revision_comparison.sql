SELECT pair[1] AS question, coalesce(pair[3], -1)::INT AS by_form_code,
    coalesce(pair[4], -1)::INT AS current_code, count(*) AS encounters
FROM (
    SELECT encounter_type, unnest([
        ('visit_type', 69, b.cur_visit_type_via, c.cur_visit_type),
        ('plan', 69, b.via_management_plan, c.follow_up_plan),
        ('colposcopy', 70, b.satisfactory_colposcopy, c.dysp_satisfactory_colposcopy),
        ('lesion_size', 70, b.cervical_lesion_size, c.dysp_cervical_lesion_size)
    ]) AS pair
    FROM $visits
    JOIN $by_form_fields b USING (encounter_id)
    JOIN $current_fields c USING (encounter_id)
)
WHERE encounter_type = pair[2]
GROUP BY ALL
