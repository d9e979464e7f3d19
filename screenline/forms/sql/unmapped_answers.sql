WITH known (concept, answers) AS (VALUES
    ('1839', '1246|1837|1838'), ('1834', '7850|9651|11755|1185|11758'), ('6709', '664|703|1067'),
    ('9434', '664|703|6971|1138'), ('7484', '1115|7507|7508'), ('7490', '1115|1447|9181|9177'),
    ('7423', '1115|7417|7418|7419|7420|10055'), ('7479', '1107|11769|10202|9724'),
    ('10380', '1107|7466|7147|11757|1667'), ('7500', '9725|7498|7496|7497|7383|7499')
)
SELECT concept, value, count(DISTINCT encounter_id) AS encounters,
    min(encounter_datetime)::DATE AS first_seen, max(encounter_datetime)::DATE AS last_seen,
    bool_or(regexp_matches(value, '^(' || answers || ')')) AS extends_known
FROM $tokens JOIN flat_obs USING (encounter_id) JOIN known USING (concept)
WHERE encounter_type = 69 AND NOT list_contains(string_split(answers, '|'), value)
GROUP BY concept, value
