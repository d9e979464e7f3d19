-- The reportable screenings, with the facts that only their form has.
SELECT *,
    list_position([obs LIKE '%!!1834=' || a || '!!%' FOR a IN [7850, 9651, 11755, 1185, 11758]], true)
        AS reason_no,
    [m[2] FOR m IN [['9434', 'via'], ['10420', 'vili'], ['885', 'pap'], ['2322', 'hpv']]
        IF obs LIKE '%!!10402=' || m[1] || '!!%'] AS methods,
    ['normal', 'ascus', 'lsil', 'hsil', 'agus', 'cancer'][list_position(
        [obs LIKE '%!!7423=' || a || '!!%' FOR a IN [1115, 7417, 7419, 7420, 7418, 10055]], true
    )] AS pap,
    ['none', 'cryotherapy', 'leep', 'thermocoagulation', 'other'][list_position(
        [obs LIKE '%!!10380=' || a || '!!%' FOR a IN [1107, 7466, 7147, 11757, 1667]], true
    )] AS treatment,
    '%!!' || CASE treatment
        WHEN 'cryotherapy' THEN 11761 WHEN 'leep' THEN 11762 WHEN 'thermocoagulation' THEN 11763
    END AS status_head,
    CASE WHEN treatment <> 'leep' AND obs LIKE status_head || '=10756!!%' THEN 'done'
        WHEN obs LIKE status_head || '=11760!!%' THEN 'single_visit'
        WHEN obs LIKE status_head || '=11759!!%' THEN 'postponed'
        WHEN obs LIKE status_head || '=10115!!%' THEN 'referred'
        ELSE 'no_status'
    END AS treatment_status
FROM $visits
WHERE encounter_type = 69
