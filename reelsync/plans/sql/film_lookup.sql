-- Document of the film with the smallest id.
SELECT d.id, (d.imdb_rating IS NOT NULL AND d.title IS NOT NULL) AS valid, d.imdb_rating, d.genre, d.title,
    d.description, d.director, d.actors_names, d.writers_names, d.actors, d.writers
FROM ({{film_documents}}) AS d WHERE d.id = (SELECT min(id) FROM filmwork)
