SELECT encounter_id, person_id,
    if(months >= 12, months // 12, sign(months) * ((abs(months) + 6) // 12))::INT AS report_age,
    age AS encounter_age
FROM (
    SELECT *, date_diff('month', birthdate, DATE '2024-06-15') + CASE
        WHEN birthdate <= DATE '2024-06-15' THEN -(dayofmonth(birthdate) > 15)::INT
        ELSE (dayofmonth(birthdate) < 15)::INT
    END AS months
    FROM $visits
)
