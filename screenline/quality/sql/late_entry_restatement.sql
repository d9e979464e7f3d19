SELECT location_id, month_start, count(*) AS screenings, count(*) FILTER (late) AS late_screenings,
    count(*) FILTER (s.abnormal) AS abnormal, count(*) FILTER (late AND s.abnormal) AS late_abnormal,
    late_screenings / screenings AS late_share, max(max_date_created) AS last_entry
FROM (
    SELECT *, date_trunc('month', day)::DATE AS month_start,
        max_date_created >= last_day(day) + 6 AS late
    FROM $screenings
) s
GROUP BY location_id, month_start
