WITH turns AS (
    SELECT person_id,
        (row_number() OVER (ORDER BY person_id) - 1) // ((count(*) OVER () + 3) // 4) + 1 AS run_no
    FROM $queued
), runs AS (
    SELECT run_no::INT AS run_no, count(*) AS persons_taken,
        count(*) FILTER (person_id NOT IN $test_persons) AS persons_built,
        coalesce(sum(n), 0)::BIGINT AS rows_written
    FROM turns LEFT JOIN (SELECT person_id, count(*) AS n FROM $visits GROUP BY ALL) USING (person_id)
    GROUP BY run_no
)
SELECT *, (sum(rows_written) OVER so_far)::BIGINT AS table_rows,
    (sum(persons_taken) OVER () - sum(persons_taken) OVER so_far)::BIGINT AS queue_left
FROM runs
WINDOW so_far AS (ORDER BY run_no)
