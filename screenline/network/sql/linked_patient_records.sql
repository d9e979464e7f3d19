WITH RECURSIVE held AS (
    SELECT DISTINCT person_id, person_attribute_type_id AS kind,
        translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM person_attribute SEMI JOIN person USING (person_id)
    WHERE kind IN (10, 40) AND voided = 0 AND text NOT IN ('', 'none', 'n/a')
), links AS (
    SELECT DISTINCT a.person_id AS a, b.person_id AS b FROM held a JOIN held b USING (kind, text)
), reached (person_id, origin) AS (
    SELECT person_id, person_id FROM person WHERE person_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = person_id
)
SELECT person_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY person_id
