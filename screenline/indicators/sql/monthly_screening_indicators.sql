SELECT location_id, date_trunc('month', day)::DATE AS month_start, location_uuid,
    count(*) AS screenings, count(DISTINCT person_id) AS patients,
    count(*) FILTER (turn = first_turn) AS first_screenings,
    count(*) FILTER (via_result = 1) AS via_negative, count(*) FILTER (via_result = 2) AS via_positive,
    count(*) FILTER (via_result = 3) AS via_suspicious,
    count(*) FILTER (hiv_status = 2) AS hiv_positive, count(*) FILTER (treated) AS treated,
    avg((via_result > 1)::INT) AS abnormal_share
FROM (SELECT *, min(turn) OVER (PARTITION BY person_id) AS first_turn FROM $screenings)
GROUP BY ALL
