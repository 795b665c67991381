-- Cursor and counts per page.
SELECT p.page, arg_max(p.modified, p.position) AS cursor_modified, arg_max(p.id, p.position) AS cursor_id,
    count(*) FILTER (WHERE f.rating IS NOT NULL AND f.title IS NOT NULL) AS accepted,
    count(*) FILTER (WHERE f.rating IS NULL OR f.title IS NULL) AS rejected
FROM ({{paged_extract}}) AS p JOIN filmwork f ON f.id = p.id
GROUP BY p.page
