-- Normalised names held by several people.
SELECT name, count(DISTINCT id) AS people, count(DISTINCT full_name) AS spellings FROM (
    SELECT id, full_name, trim(regexp_replace(lower(full_name), '\s+', ' ', 'g')) AS name
    FROM person WHERE full_name IS NOT NULL)
GROUP BY name HAVING count(DISTINCT id) >= 2
