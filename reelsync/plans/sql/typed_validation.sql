-- Failed rules per film document.
SELECT id,
    (imdb_rating IS NOT NULL AND title IS NOT NULL) AS valid,
    list_filter([CASE WHEN imdb_rating IS NULL THEN 'missing:imdb_rating' END,
                 CASE WHEN title IS NULL THEN 'missing:title' END], lambda x: x IS NOT NULL) AS errors
FROM ({{film_documents}}) AS d
