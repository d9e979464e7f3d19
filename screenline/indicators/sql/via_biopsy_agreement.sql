WITH v AS $visits
SELECT via_result, biopsy_grade, count(*) AS biopsies,
    count(*) / sum(count(*)) OVER (PARTITION BY via_result) AS share
FROM (
    SELECT b.encounter_id, b.biopsy_grade, coalesce(arg_max(s.via_result, s.turn), 0) AS via_result
    FROM v b LEFT JOIN v s ON s.person_id = b.person_id AND s.day BETWEEN b.day - 180 AND b.day
    WHERE b.biopsy_grade IS NOT NULL
    GROUP BY ALL
)
GROUP BY via_result, biopsy_grade
