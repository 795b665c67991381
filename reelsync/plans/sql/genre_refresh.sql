-- Whole valid documents of films linked to a changed genre.
SELECT v.* FROM ({{valid_documents}}) AS v WHERE v.id IN (
    SELECT gfw.film_work_id FROM genre_film_work gfw JOIN genre g ON g.id = gfw.genre_id
    WHERE g.modified > TIMESTAMPTZ '2021-06-21 23:59:59+00')
