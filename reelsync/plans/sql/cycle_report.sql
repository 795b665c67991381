-- Report of one cycle from the saved state.
WITH a AS ({{affected_films}}),
k AS ({{changed_key_counts}}),
f AS (SELECT f.id, f.rating IS NOT NULL AND f.title IS NOT NULL AS valid FROM filmwork f WHERE f.id IN (SELECT film_id FROM a))
SELECT 'refresh' AS kind, (SELECT count(*) FROM a) = 0 AS idle,
    (SELECT count(*) FROM f WHERE valid) AS loaded, (SELECT count(*) FROM f WHERE NOT valid) AS rejected,
    (SELECT changed FROM k WHERE source = 'filmwork') AS changed_films,
    (SELECT changed FROM k WHERE source = 'person') AS changed_people,
    (SELECT changed FROM k WHERE source = 'genre') AS changed_genres
