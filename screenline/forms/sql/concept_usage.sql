WITH used AS (
    SELECT encounter_type, encounter_id, concept, value,
        count(*) OVER (PARTITION BY encounter_id, concept) AS on_form,
        count(*) OVER (PARTITION BY encounter_type, concept, value) AS popularity
    FROM $tokens JOIN flat_obs USING (encounter_id)
)
SELECT encounter_type, concept, count(*) AS tokens, count(DISTINCT encounter_id) AS encounters,
    count(DISTINCT encounter_id) FILTER (on_form > 1) AS repeating_encounters,
    encounters / any_value(forms) AS form_share, count(DISTINCT value) AS distinct_values,
    first(value ORDER BY popularity DESC, value) AS top_value
FROM used
JOIN (SELECT encounter_type, count(*) AS forms FROM flat_obs GROUP BY ALL) USING (encounter_type)
GROUP BY encounter_type, concept
