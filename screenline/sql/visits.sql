-- The reportable encounters with the facts that jobs share. `turn` orders them.
SELECT e.*, p.gender, p.birthdate, p.death_date, p.date_voided, l.uuid AS location_uuid,
    row_number() OVER (ORDER BY encounter_datetime, encounter_id) AS turn,
    encounter_datetime::DATE AS day,
    CASE WHEN day >= birthdate THEN
        (strftime(day, '%Y%m%d')::INT - strftime(birthdate, '%Y%m%d')::INT) // 10000
    END AS age,
    CASE WHEN encounter_type <> 69 THEN NULL WHEN obs LIKE '%!!9434=664!!%' THEN 1
        WHEN obs LIKE '%!!9434=703!!%' THEN 2 WHEN obs LIKE '%!!9434=6971!!%' THEN 3
    END::TINYINT AS via_result,
    coalesce(via_result > 1, false) AS abnormal,
    CASE WHEN encounter_type <> 69 THEN NULL WHEN obs LIKE '%!!6709=664!!%' THEN 1
        WHEN obs LIKE '%!!6709=703!!%' THEN 2 WHEN obs LIKE '%!!6709=1067!!%' THEN 3
    END::TINYINT AS hiv_status,
    CASE hiv_status WHEN 1 THEN 'negative' WHEN 2 THEN 'positive' ELSE 'unknown' END AS hiv_group,
    encounter_type = 69
        AND regexp_matches(coalesce(obs, ''), '!!(1176[13]=10756|1176[123]=11760)!!') AS treated,
    CASE WHEN encounter_type <> 147 THEN NULL
        WHEN regexp_matches(obs, '!!7645=(8276|9617|7421|7422|9618)!!') THEN 'cancer'
        WHEN regexp_matches(obs, '!!7645=(7425|7216|9621)!!') THEN 'high'
        WHEN regexp_matches(obs, '!!7645=(7424|1447|9620)!!') THEN 'low'
        WHEN regexp_matches(obs, '!!7645=(1115|149|8282)!!') THEN 'benign'
    END AS biopsy_grade,
    CASE WHEN encounter_type <> 147 THEN NULL
        WHEN obs LIKE '%!!9868=9852!!%' THEN 1 WHEN obs LIKE '%!!9868=9856!!%' THEN 2
        WHEN obs LIKE '%!!9868=9860!!%' THEN 3 WHEN obs LIKE '%!!9868=9864!!%' THEN 4
    END::TINYINT AS stage,
    r.as_time::DATE AS return_date
FROM $clinical e
JOIN $patients p USING (person_id)
JOIN locations l USING (location_id)
LEFT JOIN (SELECT * FROM $answers WHERE concept = '5096') r USING (encounter_id)
