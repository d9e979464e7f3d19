SELECT location_id, day AS encounter_day, count(*) FILTER (encounter_type = 69) AS screenings,
    count(*) FILTER (encounter_type = 70) AS colposcopies,
    count(*) FILTER (encounter_type = 147) AS pathology_reports,
    count(*) FILTER (via_result > 1) AS abnormal
FROM $visits
GROUP BY ALL
