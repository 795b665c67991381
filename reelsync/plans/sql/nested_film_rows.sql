-- Film columns with distinct credit records and genre names.
WITH credit AS (
    SELECT DISTINCT pfw.film_work_id, p.id AS pid, p.full_name AS pname, pfw.role
    FROM person_filmwork pfw JOIN person p ON p.id = pfw.person_id
),
persons AS (
    SELECT film_work_id,
        list({'person_id': pid, 'person_name': pname, 'person_role': role}
             ORDER BY pid, pname NULLS LAST, role NULLS LAST) AS persons
    FROM credit GROUP BY film_work_id
),
named_link AS (
    SELECT DISTINCT gfw.film_work_id, g.name
    FROM genre_film_work gfw LEFT JOIN genre g ON g.id = gfw.genre_id
),
genres AS (
    SELECT film_work_id, list(name ORDER BY name ASC NULLS LAST) AS genres FROM named_link GROUP BY film_work_id
)
SELECT fw.id, fw.title, fw.description, fw.rating, fw.type, fw.created, fw.modified,
    coalesce(p.persons, []::STRUCT(person_id VARCHAR, person_name VARCHAR, person_role VARCHAR)[]) AS persons,
    coalesce(g.genres, [NULL::VARCHAR]) AS genres
FROM filmwork fw
LEFT JOIN persons p ON p.film_work_id = fw.id
LEFT JOIN genres g ON g.film_work_id = fw.id
