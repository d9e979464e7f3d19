WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY turn)
        - row_number() OVER (PARTITION BY person_id, hiv_status ORDER BY turn) AS run
    FROM $screenings
    WHERE hiv_status IN (1, 2)
)
SELECT person_id, (row_number() OVER periods)::INT AS period_no, hiv_status,
    min(encounter_datetime) AS valid_from, lead(min(encounter_datetime)) OVER periods AS valid_to,
    count(*) AS screenings, hiv_status = 1 AND period_no > 1 AS reverted
FROM runs
GROUP BY person_id, hiv_status, run
WINDOW periods AS (PARTITION BY person_id ORDER BY min(turn))
