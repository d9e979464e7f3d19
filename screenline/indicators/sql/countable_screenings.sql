WITH RECURSIVE s AS MATERIALIZED (SELECT encounter_id, person_id, day, turn FROM $screenings),
anchors AS (
    SELECT * FROM (SELECT DISTINCT ON (person_id) *, 1 AS round_no FROM s ORDER BY turn)
    UNION ALL
    SELECT s.*, round_no + 1
    FROM anchors a JOIN s ON s.person_id = a.person_id AND s.day >= a.day + 365
    QUALIFY row_number() OVER (PARTITION BY s.person_id ORDER BY s.turn) = 1
)
SELECT s.encounter_id, s.person_id, s.turn = a.turn AS counted, round_no,
    a.encounter_id AS anchor_encounter_id
FROM s ASOF JOIN anchors a ON s.person_id = a.person_id AND s.turn >= a.turn
