SELECT year(day)::INT AS screening_year, coalesce(band, 'all') AS age_band,
    coalesce(hiv, 'all') AS hiv_group, count(*) AS screenings, count(DISTINCT person_id) AS patients,
    count(via_result) AS via_results, count(*) FILTER (via_result > 1) AS abnormal,
    avg((via_result > 1)::INT) AS abnormal_share
FROM (
    SELECT *, hiv_group AS hiv, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under_25'
        WHEN age < 50 THEN '25_to_49' ELSE '50_plus'
    END AS band
    FROM $screenings
)
GROUP BY year(day), CUBE (band, hiv)
