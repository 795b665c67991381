-- Films per person and known role.
WITH c AS (
    SELECT DISTINCT person_id, role, film_work_id FROM person_filmwork
    WHERE role IN ('actor', 'writer', 'director') AND film_work_id IN (SELECT id FROM filmwork)
)
SELECT p.id, p.full_name,
    coalesce((SELECT list(film_work_id ORDER BY film_work_id) FROM c WHERE c.person_id = p.id AND role = 'actor'), []::VARCHAR[]) AS actor_films,
    coalesce((SELECT list(film_work_id ORDER BY film_work_id) FROM c WHERE c.person_id = p.id AND role = 'writer'), []::VARCHAR[]) AS writer_films,
    coalesce((SELECT list(film_work_id ORDER BY film_work_id) FROM c WHERE c.person_id = p.id AND role = 'director'), []::VARCHAR[]) AS director_films
FROM person p
