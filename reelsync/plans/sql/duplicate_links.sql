-- Links recorded more than once.
SELECT 'person_filmwork' AS table_name, film_work_id, person_id AS other_id, role, count(*) AS copies
FROM person_filmwork GROUP BY film_work_id, person_id, role HAVING count(*) > 1
UNION ALL
SELECT 'genre_film_work', film_work_id, genre_id, NULL, count(*)
FROM genre_film_work GROUP BY film_work_id, genre_id HAVING count(*) > 1
