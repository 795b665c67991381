-- Changed rows of each source and films to rebuild, per cycle ending every 15 minutes.
WITH logged AS (
    SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, committed - INTERVAL 1 MICROSECOND) + INTERVAL 15 MINUTE AS cycle_end, source, entity_id
    FROM content_changes
    WHERE (source = 'filmwork' AND entity_id IN (SELECT id FROM filmwork)) OR (source = 'person' AND entity_id IN (SELECT id FROM person))
       OR (source = 'genre' AND entity_id IN (SELECT id FROM genre))
),
reached AS (
    SELECT cycle_end, entity_id AS film_id FROM logged WHERE source = 'filmwork'
    UNION SELECT cycle_end, film_work_id FROM logged JOIN person_filmwork ON source = 'person' AND person_id = entity_id
    UNION SELECT cycle_end, film_work_id FROM logged JOIN genre_film_work ON source = 'genre' AND genre_id = entity_id
)
SELECT cycle_end, count(*) FILTER (source = 'filmwork') AS films, count(*) FILTER (source = 'person') AS persons,
    count(*) FILTER (source = 'genre') AS genres,
    (SELECT count(*) FROM reached r WHERE r.cycle_end = l.cycle_end AND film_id IN (SELECT id FROM filmwork)) AS films_rebuilt
FROM logged l GROUP BY cycle_end
