-- The document of each touched film, and a deletion for each changed film that is gone.
SELECT d.id, 'index' AS action, d.* EXCLUDE (id) FROM ({{continuous_sync}}) AS d
UNION ALL BY NAME
SELECT DISTINCT entity_id AS id, 'delete' AS action FROM content_changes AS c
WHERE source = 'filmwork' AND NOT EXISTS (SELECT 1 FROM filmwork AS f WHERE f.id = c.entity_id)
