-- One search document per film, written as plain SQL over the five source tables.
WITH credit AS (
    SELECT DISTINCT pfw.film_work_id, p.id AS pid, p.full_name AS pname, pfw.role
    FROM person_filmwork pfw JOIN person p ON p.id = pfw.person_id
),
by_role AS (
    SELECT film_work_id,
        list(pname ORDER BY pid, pname NULLS LAST) FILTER (WHERE role = 'director') AS director,
        list(pname ORDER BY pid, pname NULLS LAST) FILTER (WHERE role = 'actor') AS actors_names,
        list(pname ORDER BY pid, pname NULLS LAST) FILTER (WHERE role = 'writer') AS writers_names,
        list({'id': pid, 'name': pname} ORDER BY pid, pname NULLS LAST) FILTER (WHERE role = 'actor') AS actors,
        list({'id': pid, 'name': pname} ORDER BY pid, pname NULLS LAST) FILTER (WHERE role = 'writer') AS writers
    FROM credit GROUP BY film_work_id
),
named_link AS (
    SELECT DISTINCT gfw.film_work_id, g.name
    FROM genre_film_work gfw LEFT JOIN genre g ON g.id = gfw.genre_id
),
genres AS (
    SELECT film_work_id, list(name ORDER BY name ASC NULLS LAST) AS genre
    FROM named_link GROUP BY film_work_id
)
SELECT fw.id,
    fw.rating AS imdb_rating,
    coalesce(g.genre, [NULL::VARCHAR]) AS genre,
    fw.title,
    fw.description,
    coalesce(r.director, []::VARCHAR[]) AS director,
    coalesce(r.actors_names, []::VARCHAR[]) AS actors_names,
    coalesce(r.writers_names, []::VARCHAR[]) AS writers_names,
    coalesce(r.actors, []::STRUCT(id VARCHAR, name VARCHAR)[]) AS actors,
    coalesce(r.writers, []::STRUCT(id VARCHAR, name VARCHAR)[]) AS writers
FROM filmwork fw
LEFT JOIN by_role r ON r.film_work_id = fw.id
LEFT JOIN genres g ON g.film_work_id = fw.id
