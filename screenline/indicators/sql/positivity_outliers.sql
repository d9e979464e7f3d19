SELECT location_id, year(day)::INT AS screening_year, count(*) AS via_results,
    sum(found)::BIGINT AS abnormal, sum(p) AS expected,
    sum(found) / nullif(sum(p), 0) AS standardised_ratio,
    abs(sum(found) - sum(p)) > 3.09 * sqrt(sum(p * (1 - p))) AS outlier
FROM (
    SELECT *, abnormal::INT AS found, avg(found) OVER (PARTITION BY year(day), hiv_group) AS p
    FROM $screenings
    WHERE via_result IS NOT NULL
)
GROUP BY ALL
