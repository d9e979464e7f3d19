WITH legs (leg, opens, closes) AS (
    VALUES ('sample_to_diagnosis', '10060', '9728'), ('diagnosis_to_notice', '9728', '10061')
), dates AS $answers, spans AS (
    SELECT location_id, year(day)::INT AS encounter_year, leg,
        (b.as_time::DATE - a.as_time::DATE)::INT AS days
    FROM $visits v
    JOIN legs ON encounter_type = 147
    LEFT JOIN dates a ON a.encounter_id = v.encounter_id AND a.concept = opens
    LEFT JOIN dates b ON b.encounter_id = v.encounter_id AND b.concept = closes
)
SELECT * EXCLUDE (sorted), sorted[(measured + 1) // 2] AS median_days,
    sorted[(9 * measured + 9) // 10] AS p90_days, sorted[measured] AS max_days
FROM (
    SELECT location_id, encounter_year, leg, count(*) - count(days) AS incomplete,
        count(*) FILTER (days < 0) AS out_of_order, count(*) FILTER (days >= 0) AS measured,
        list(days ORDER BY days) FILTER (days >= 0) AS sorted
    FROM spans
    GROUP BY ALL
)
