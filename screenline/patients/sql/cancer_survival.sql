WITH followed AS (
    SELECT stage, death_date::DATE <= DATE '2024-06-15' AS died,
        (if(died, death_date::DATE, DATE '2024-06-15') - day)::INT AS days
    FROM (SELECT DISTINCT ON (person_id) * FROM $visits WHERE stage IS NOT NULL ORDER BY turn)
), events AS (
    SELECT stage, days AS follow_up_days,
        (SELECT count(*) FROM followed o WHERE o.stage = f.stage AND o.days >= f.days) AS at_risk,
        count(*) AS deaths
    FROM followed f
    WHERE died AND days >= 0
    GROUP BY stage, days
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY stage ORDER BY follow_up_days) AS survival
FROM events
