WITH sites (site, concept, answers) AS (VALUES
    ('cervix', 7645,
        [1115, 7424, 7425, 7216, 1447, 149, 8282, 9620, 8276, 9617, 9621, 7421, 7422, 9618]),
    ('vagina', 7647,
        [1115, 7492, 7491, 7435, 6537, 1447, 8282, 9620, 8276, 9617, 9621, 7421, 7422, 9618]),
    ('vulva', 7646, [1115, 7489, 7488, 7483, 9618, 1447, 8282, 9620, 8276, 9617, 9621, 7421, 7422]),
    ('ecc', 10204, [1115, 7424, 7425, 7216, 149, 8282, 9620, 8276, 9617, 9621, 7421, 7422, 9618]),
    ('endometrium', 10207, [1115, 9620, 8282, 8726, 9617, 9621, 7421, 7422, 9618, 5622])
), rules AS (
    SELECT site, concept, unnest(answers) AS answer, unnest(range(1, len(answers) + 1)) AS place
    FROM sites
)
SELECT encounter_id, site, person_id, arg_min(answer, place) AS answer_id, min(place)::TINYINT AS code
FROM flat_obs JOIN rules ON contains(obs, '!!' || concept || '=' || answer || '!!')
WHERE encounter_type = 147
GROUP BY ALL
