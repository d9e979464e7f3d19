-- The pieces that name a concept.
SELECT encounter_id,
    (row_number() OVER (PARTITION BY encounter_id ORDER BY piece_no) - 1)::INT AS pos,
    regexp_extract(piece, '^!!([0-9]+)=', 1) AS concept,
    replace(regexp_replace(piece, '^!![0-9]+=', ''), '!!', '') AS value
FROM $pieces
WHERE regexp_matches(piece, '^!![0-9]+=')
