WITH matched AS (
    SELECT s.day, coalesce(s.obs, '') AS form, l.obs AS lab
    FROM $screenings s
    LEFT JOIN (FROM flat_lab_obs WHERE regexp_matches(obs, '!!2322=(664|703|1138)!!')) l
        ON l.person_id = s.person_id AND test_datetime::DATE BETWEEN day AND day + 60
    QUALIFY row_number() OVER (PARTITION BY s.encounter_id ORDER BY test_datetime, l.encounter_id) = 1
)
SELECT year(day)::INT AS screening_year, form LIKE '%!!10402=2322!!%' AS hpv_tested,
    CASE WHEN form LIKE '%!!9434=664!!%' THEN 'negative' WHEN form LIKE '%!!9434=703!!%' THEN 'positive'
        WHEN form LIKE '%!!9434=1138!!%' THEN 'indeterminate' ELSE 'none'
    END AS reported,
    CASE WHEN lab LIKE '%!!2322=664!!%' THEN 'negative' WHEN lab LIKE '%!!2322=703!!%' THEN 'positive'
        WHEN lab LIKE '%!!2322=1138!!%' THEN 'indeterminate' ELSE 'none'
    END AS laboratory,
    count(*) AS screenings
FROM matched
GROUP BY ALL
