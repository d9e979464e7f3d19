WITH questions (concept, listed) AS (VALUES
    ('9434', [664, 703, 6971]), ('6709', [664, 703, 1067]), ('7381', [664, 703]),
    ('8351', [1065, 1066]), ('9589', [1065, 1066])
), rules AS (
    SELECT concept, unnest(listed) AS answer, unnest(range(len(listed))) AS priority FROM questions
)
SELECT encounter_id, concept, person_id, string_agg(answer, ',' ORDER BY priority) AS answers,
    arg_min(answer, priority) AS reported_answer,
    arg_min(answer, strpos(obs, '!!' || concept || '=' || answer || '!!')) AS entered_first
FROM flat_obs JOIN rules ON contains(obs, '!!' || concept || '=' || answer || '!!')
WHERE encounter_type = 69
GROUP BY ALL
HAVING count(*) > 1
