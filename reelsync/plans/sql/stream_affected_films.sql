-- Films each feed change touches.
WITH c AS (SELECT DISTINCT change_id, source, entity_id, committed FROM content_changes),
t AS (
    SELECT entity_id AS film_id, change_id, committed FROM c WHERE source = 'filmwork'
    UNION ALL
    SELECT pfw.film_work_id, c.change_id, c.committed FROM c JOIN person_filmwork pfw
        ON c.source = 'person' AND pfw.person_id = c.entity_id
    UNION ALL
    SELECT gfw.film_work_id, c.change_id, c.committed FROM c JOIN genre_film_work gfw
        ON c.source = 'genre' AND gfw.genre_id = c.entity_id
)
SELECT film_id, min(committed) AS first_committed, count(DISTINCT change_id) AS causes
FROM t WHERE film_id IN (SELECT id FROM filmwork) GROUP BY film_id
