WITH v AS $visits, followed AS (
    SELECT i.person_id, i.day, i.via_result, bool_or(f.encounter_type = 70) AS examined,
        bool_or(f.encounter_type = 147) AS biopsied, bool_or(f.treated) AS cared_for
    FROM (SELECT DISTINCT ON (person_id) * FROM v WHERE abnormal ORDER BY turn) i
    JOIN v f ON f.person_id = i.person_id AND f.day BETWEEN i.day AND i.day + 180
    GROUP BY ALL
)
SELECT date_trunc('quarter', day)::DATE AS quarter_start, via_result, count(*) AS patients,
    count(*) FILTER (examined) AS colposcopy, count(*) FILTER (biopsied) AS pathology,
    count(*) FILTER (cared_for) AS treated,
    count(*) FILTER (NOT (examined OR biopsied OR cared_for)) AS no_follow_up
FROM followed
GROUP BY ALL
