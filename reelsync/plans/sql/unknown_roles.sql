-- Stored roles the documents ignore.
SELECT role, count(*) AS credits, count(DISTINCT film_work_id) AS films,
    coalesce(lower(trim(role)) IN ('actor', 'writer', 'director'), false) AS near_known
FROM person_filmwork
WHERE role IS NULL OR role NOT IN ('actor', 'writer', 'director')
GROUP BY role
