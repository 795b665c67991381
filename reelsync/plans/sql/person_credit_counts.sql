-- Credits per person and stored role.
SELECT pfw.person_id, pfw.role, count(DISTINCT f.id) AS films, count(*) AS links
FROM person_filmwork pfw LEFT JOIN filmwork f ON f.id = pfw.film_work_id
WHERE pfw.person_id IN (SELECT id FROM person)
GROUP BY pfw.person_id, pfw.role
