-- Genre names that collide after accent, case and blank folding.
SELECT folded, list(id ORDER BY id) AS ids, list(DISTINCT name ORDER BY name) AS names FROM (
    SELECT id, name, trim(regexp_replace(lower(strip_accents(name)), '\s+', ' ', 'g')) AS folded
    FROM genre WHERE name IS NOT NULL)
GROUP BY folded HAVING count(DISTINCT id) >= 2
