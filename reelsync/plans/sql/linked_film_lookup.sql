-- Documents of the films linked to one person and to one genre.
WITH linked AS (
    SELECT DISTINCT 'person' AS kind, person_id AS linked_id, film_work_id AS film_id FROM person_filmwork
    WHERE person_id = (SELECT min(id) FROM person WHERE full_name = 'Unknown')
    UNION ALL
    SELECT DISTINCT 'genre', genre_id, film_work_id FROM genre_film_work
    WHERE genre_id = (SELECT min(id) FROM genre WHERE name = 'Drama')
)
SELECT kind, linked_id, d.id, (d.imdb_rating IS NOT NULL AND d.title IS NOT NULL) AS valid, d.imdb_rating, d.genre, d.title,
    d.description, d.director, d.actors_names, d.writers_names, d.actors, d.writers
FROM linked JOIN ({{film_documents}}) AS d ON d.id = film_id
