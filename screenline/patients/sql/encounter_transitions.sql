SELECT from_type, coalesce(p.to_type, 0) AS to_type, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
FROM $visit_pairs p
GROUP BY from_type, p.to_type
