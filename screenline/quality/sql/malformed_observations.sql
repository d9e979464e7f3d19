SELECT encounter_id, piece_no, piece,
    CASE WHEN NOT regexp_matches(piece, '^!!\d+=') THEN 'no_concept'
        WHEN NOT regexp_full_match(piece, '(?s)!!\d+=.*!!') THEN 'unclosed'
        WHEN regexp_full_match(piece, '(?s)!!\d+=.*!!.*!!') THEN 'inner_boundary'
    END AS problem
FROM $pieces
WHERE problem IS NOT NULL
