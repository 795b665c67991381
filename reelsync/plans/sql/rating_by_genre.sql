-- Rating statistics of valid documents per genre name.
SELECT genre, count(DISTINCT id) AS films, avg(imdb_rating) AS avg_rating,
    min(imdb_rating) AS min_rating, max(imdb_rating) AS max_rating
FROM (SELECT id, imdb_rating, unnest(genre) AS genre FROM ({{valid_documents}}) AS v)
GROUP BY genre
