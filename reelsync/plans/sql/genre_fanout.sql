-- Films linked to changed genres.
SELECT gfw.film_work_id AS film_id, count(DISTINCT gfw.genre_id) AS changed_genres
FROM genre_film_work gfw JOIN ({{changed_genre_keys}}) AS c ON c.id = gfw.genre_id
WHERE gfw.film_work_id IN (SELECT id FROM filmwork)
GROUP BY gfw.film_work_id
