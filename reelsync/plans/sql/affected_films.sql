-- Films affected since the saved state, with causes.
WITH st AS (SELECT source, watermark FROM ({{checkpoint_state}}) AS s),
lo AS (SELECT (SELECT watermark FROM st WHERE source = 'filmwork') AS wf,
              (SELECT watermark FROM st WHERE source = 'person') AS wp,
              (SELECT watermark FROM st WHERE source = 'genre') AS wg),
direct AS (
    SELECT id AS film_id FROM filmwork, lo
    WHERE modified IS NOT NULL AND (wf IS NULL OR modified > wf)
),
via_person AS (
    SELECT DISTINCT pfw.film_work_id AS film_id FROM person_filmwork pfw
    JOIN person p ON p.id = pfw.person_id, lo
    WHERE p.modified IS NOT NULL AND (wp IS NULL OR p.modified > wp)
      AND pfw.film_work_id IN (SELECT id FROM filmwork)
),
via_genre AS (
    SELECT DISTINCT gfw.film_work_id AS film_id FROM genre_film_work gfw
    JOIN genre g ON g.id = gfw.genre_id, lo
    WHERE g.modified IS NOT NULL AND (wg IS NULL OR g.modified > wg)
      AND gfw.film_work_id IN (SELECT id FROM filmwork)
)
SELECT film_id, bool_or(c = 'f') AS by_film, bool_or(c = 'p') AS by_person, bool_or(c = 'g') AS by_genre
FROM (SELECT film_id, 'f' AS c FROM direct UNION ALL SELECT film_id, 'p' FROM via_person
      UNION ALL SELECT film_id, 'g' FROM via_genre)
GROUP BY film_id
