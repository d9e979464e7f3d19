WITH counts AS (
    SELECT encounter_id, max(TRY_CAST(as_number AS TINYINT)) FILTER (concept = '1053') AS parity,
        max(TRY_CAST(as_number AS TINYINT)) FILTER (concept = '5624') AS gravida
    FROM $answers
    GROUP BY ALL
)
SELECT encounter_id, rule[1] AS rule_name, person_id, location_id
FROM (
    SELECT *, unnest([
        ('male', gender IN ('M', 'm')),
        ('before_birth', day < birthdate),
        ('after_death', day > death_date::DATE),
        ('future', day > DATE '2024-06-15'),
        ('age_over_100', age > 100),
        ('parity_over_gravida', encounter_type = 69 AND parity > gravida),
        ('pregnant_after_menopause',
            encounter_type = 69 AND obs LIKE '%!!8351=1065!!%' AND obs LIKE '%!!2061=6496!!%'),
        ('return_in_past', return_date < day)
    ]) AS rule
    FROM $visits LEFT JOIN counts USING (encounter_id)
)
WHERE rule[2]
