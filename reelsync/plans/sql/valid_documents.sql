-- Documents a full rebuild indexes: rating and title present.
SELECT * FROM ({{film_documents}}) AS d WHERE d.imdb_rating IS NOT NULL AND d.title IS NOT NULL
