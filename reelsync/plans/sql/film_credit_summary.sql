-- Distinct credited people per film and stored role.
SELECT pfw.film_work_id AS film_id, pfw.role, count(DISTINCT pfw.person_id) AS people,
    coalesce(pfw.role IN ('actor', 'writer', 'director'), false) AS known
FROM person_filmwork pfw
WHERE pfw.person_id IN (SELECT id FROM person) AND pfw.film_work_id IN (SELECT id FROM filmwork)
GROUP BY pfw.film_work_id, pfw.role
