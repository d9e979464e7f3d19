WITH s AS $screenings
SELECT year(day)::INT AS screening_year,
    CASE WHEN obs LIKE '%!!7381=664!!%' THEN 'negative' WHEN obs LIKE '%!!7381=703!!%' THEN 'positive'
        ELSE 'none'
    END AS stated,
    coalesce(['negative', 'positive', 'positive'][earlier], 'none') AS recorded,
    count(*) AS screenings, count(DISTINCT person_id) AS patients
FROM (
    SELECT *, (
        SELECT arg_max(e.via_result, e.turn) FROM s e WHERE e.person_id = s.person_id AND e.day < s.day
    ) AS earlier
    FROM s
)
GROUP BY ALL
