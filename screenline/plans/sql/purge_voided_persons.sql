SELECT location_id, count(*) AS rows_before, count(date_voided) AS rows_deleted,
    count(DISTINCT person_id) FILTER (date_voided IS NOT NULL) AS persons_deleted,
    count(*) FILTER (date_voided IS NULL) AS rows_after
FROM $visits
GROUP BY location_id
