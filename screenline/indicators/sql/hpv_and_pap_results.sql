SELECT year(day)::INT AS screening_year, hiv_group,
    count(*) FILTER (obs LIKE '%!!10402=2322!!%') AS hpv_tested,
    count(*) FILTER (types[1]) AS hpv_16, count(*) FILTER (types[2]) AS hpv_18,
    count(*) FILTER (types[3]) AS hpv_45, count(*) FILTER (list_sum(types::INT[]) > 1) AS hpv_multiple,
    count(*) FILTER (pap = 'normal') AS pap_normal, count(*) FILTER (pap = 'ascus') AS pap_ascus,
    count(*) FILTER (pap = 'lsil') AS pap_lsil, count(*) FILTER (pap = 'hsil') AS pap_hsil,
    count(*) FILTER (pap = 'agus') AS pap_agus, count(*) FILTER (pap = 'cancer') AS pap_cancer
FROM (
    SELECT *, [obs LIKE '%!!11776=' || a || '!!%' FOR a IN [11773, 11774, 11775]] AS types
    FROM $screenings
)
GROUP BY ALL
