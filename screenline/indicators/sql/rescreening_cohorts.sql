WITH s AS (SELECT DISTINCT person_id, year(day)::INT AS seen FROM $screenings), follow_up AS (
    SELECT person_id, min(seen) AS cohort_year, unnest(generate_series(min(seen), 2024)) AS later
    FROM s
    GROUP BY person_id
)
SELECT cohort_year, (later - cohort_year)::INT AS years_since, count(*) AS cohort_size,
    count(seen) AS screened, count(seen) / count(*) AS screened_share
FROM follow_up f LEFT JOIN s ON s.person_id = f.person_id AND seen = later
GROUP BY ALL
