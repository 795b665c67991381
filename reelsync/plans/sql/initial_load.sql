-- Valid documents of films changed after the floor, up to the current maximum.
SELECT v.* FROM ({{valid_documents}}) AS v JOIN filmwork f ON f.id = v.id
WHERE f.modified > TIMESTAMPTZ '2021-06-15 00:00:00+00' AND f.modified <= (SELECT max(modified) FROM filmwork)
