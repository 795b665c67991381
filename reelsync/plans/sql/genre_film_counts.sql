-- Existing films per genre.
SELECT g.id AS genre_id, g.name, count(DISTINCT f.id) AS films
FROM genre g LEFT JOIN genre_film_work gfw ON gfw.genre_id = g.id
LEFT JOIN filmwork f ON f.id = gfw.film_work_id
GROUP BY g.id, g.name
