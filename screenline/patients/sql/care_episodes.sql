WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY person_id ORDER BY turn) AS gap FROM $visits
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 90) OVER (PARTITION BY person_id ORDER BY turn) AS n
    FROM gaps
)
SELECT person_id, n::INT AS episode_no, min(encounter_datetime) AS started_at,
    max(encounter_datetime) AS ended_at, count(*) AS encounters,
    count(DISTINCT location_id)::INT AS locations_visited,
    arg_min(encounter_type, turn) AS first_type, arg_max(encounter_type, turn) AS last_type,
    bool_or(abnormal) AS abnormal, bool_or(treated) AS treated
FROM numbered
GROUP BY person_id, n
