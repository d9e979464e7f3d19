SELECT period_start, location_id, method, coalesce(reason, 'all') AS visit_reason,
    coalesce(band, 'all') AS age_band, coalesce(hiv, 'all') AS hiv_group,
    count(*) AS screenings, count(DISTINCT person_id) AS patients, count(via_result) AS via_results,
    count(*) FILTER (via_result = 2) AS via_positive,
    count(*) FILTER (via_result = 3) AS via_suspicious,
    count(*) FILTER (regexp_matches(obs, '!!11776=1177[345]!!')) AS hpv_type_found,
    count(pap) AS pap_results, count(*) FILTER (pap <> 'normal') AS pap_abnormal,
    count(*) FILTER (s.treated) AS treated,
    count(*) FILTER (s.treated AND via_result = 2) AS via_positive_treated,
    count(*) FILTER (given = 'cryotherapy') AS treated_by_cryotherapy,
    count(*) FILTER (given = 'leep') AS treated_by_leep,
    count(*) FILTER (given = 'thermocoagulation') AS treated_by_thermocoagulation,
    count(*) FILTER (treatment_status = 'postponed') AS treatment_postponed,
    count(*) FILTER (treatment_status = 'referred') AS treatment_referred,
    avg((via_result > 1)::INT) AS via_abnormal_share, avg((pap <> 'normal')::INT) AS pap_abnormal_share,
    avg(s.treated::INT) FILTER (via_result = 2) AS same_visit_treatment_share
FROM (
    SELECT *, date_trunc('quarter', day)::DATE AS period_start, hiv_group AS hiv,
        unnest(if(len(methods) = 0, ['none'], methods) || ['all']) AS method,
        coalesce(
            ['initial', 'routine', 'post_treatment', 'treatment', 'complications'][reason_no], 'unknown'
        ) AS reason,
        CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under_25'
            WHEN age < 50 THEN '25_to_49' ELSE '50_plus'
        END AS band,
        if(treatment_status IN ('done', 'single_visit'), treatment, NULL) AS given
    FROM $screenings
) s
GROUP BY period_start, method, ROLLUP (location_id), GROUPING SETS (
    (), (reason), (band), (hiv), (band, hiv), (reason, band, hiv)
)
