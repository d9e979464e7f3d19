SELECT location_id, month_start, count(*) FILTER (months_ago = 0) AS screenings,
    count(DISTINCT person_id) FILTER (months_ago < 12) AS patients_12m,
    avg((via_result > 1)::INT) FILTER (months_ago < 12) AS abnormal_share_12m,
    count(DISTINCT person_id) AS patients_to_date
FROM (
    SELECT *, (date_trunc('month', day) + to_months(months_ago))::DATE AS month_start
    FROM (
        SELECT location_id, person_id, day, via_result,
            unnest(generate_series(0, date_diff('month', day, DATE '2024-06-01'))) AS months_ago
        FROM $screenings
    )
)
GROUP BY ALL
