-- Whole valid documents of every film affected since the saved state.
SELECT v.* FROM ({{valid_documents}}) AS v WHERE v.id IN (SELECT film_id FROM ({{affected_films}}))
