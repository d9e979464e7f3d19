SELECT location_id, date_trunc('quarter', day)::DATE AS quarter_start, treatment AS method,
    count(*) AS screenings, count(*) FILTER (treatment_status = 'done') AS done,
    count(*) FILTER (treatment_status = 'single_visit') AS single_visit,
    count(*) FILTER (treatment_status = 'postponed') AS postponed,
    count(*) FILTER (treatment_status = 'referred') AS referred,
    count(*) FILTER (treatment_status = 'no_status') AS no_status,
    avg((treatment_status = 'single_visit')::INT) AS single_visit_share
FROM $screenings
WHERE treatment <> 'none'
GROUP BY ALL
