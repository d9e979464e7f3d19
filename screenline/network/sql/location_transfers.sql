SELECT from_location_id, to_location_id, count(*) AS moves, count(DISTINCT person_id) AS patients,
    count(*) FILTER (abnormal) AS after_abnormal, avg(days) AS mean_days
FROM $visit_pairs
WHERE from_location_id <> to_location_id
GROUP BY ALL
