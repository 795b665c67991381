-- Rejected films per failure reason.
SELECT error, count(DISTINCT id) AS films FROM (
    SELECT id, 'missing:imdb_rating' AS error FROM filmwork WHERE rating IS NULL
    UNION ALL
    SELECT id, 'missing:title' AS error FROM filmwork WHERE title IS NULL
) GROUP BY error
