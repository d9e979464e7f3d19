-- Packed strings cut at each separator.
SELECT encounter_id, unnest(range(len(parts)))::INT AS piece_no, unnest(parts) AS piece
FROM (SELECT encounter_id, string_split(obs, ' ## ') AS parts FROM flat_obs WHERE obs <> '')
