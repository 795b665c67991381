-- Versions and copies per indexed id.
SELECT doc_id, count(DISTINCT indexed_at) AS versions, count(*) AS copies,
    min(indexed_at) AS first_at, max(indexed_at) AS last_at
FROM movie_docs GROUP BY doc_id
