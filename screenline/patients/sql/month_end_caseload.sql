WITH months AS (
    SELECT last_day(range::DATE) AS month_end
    FROM range(DATE '2018-01-01', DATE '2024-06-01', INTERVAL 1 MONTH)
), standing AS (
    SELECT location_id, month_end, CASE WHEN death_date::DATE <= month_end THEN 'dead'
        WHEN month_end - coalesce(return_date, day + 365) > 90 THEN 'lapsed' ELSE 'active'
    END AS status
    FROM months JOIN $visits ON day <= month_end
    QUALIFY turn = max(turn) OVER (PARTITION BY person_id, month_end)
)
SELECT location_id, month_end, count(*) FILTER (status = 'active') AS active,
    count(*) FILTER (status = 'lapsed') AS lapsed, count(*) FILTER (status = 'dead') AS dead
FROM standing
GROUP BY ALL
