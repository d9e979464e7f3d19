SELECT quarter_start, visit_reason, method, count(*) AS screenings, count(*) / max(cell) AS share
FROM (
    SELECT date_trunc('quarter', day)::DATE AS quarter_start, coalesce(reason_no, 0) AS visit_reason,
        count(*) OVER (PARTITION BY quarter_start, visit_reason) AS cell,
        unnest(if(len(methods) = 0, ['none'], methods)) AS method
    FROM $screenings
)
GROUP BY ALL
