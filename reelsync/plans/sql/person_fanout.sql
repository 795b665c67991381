-- Films crediting changed people.
SELECT pfw.film_work_id AS film_id, count(DISTINCT pfw.person_id) AS changed_people
FROM person_filmwork pfw JOIN ({{changed_person_keys}}) AS c ON c.id = pfw.person_id
WHERE pfw.film_work_id IN (SELECT id FROM filmwork)
GROUP BY pfw.film_work_id
