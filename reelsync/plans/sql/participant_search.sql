-- Documents crediting a name or surname matching each person search.
WITH s AS (
    SELECT search_id, trim(regexp_replace(lower(query_text), '\s+', ' ', 'g')) AS q
    FROM search_log WHERE kind = 'person'
),
n AS (SELECT DISTINCT name, id, role FROM ({{name_search_index}}) WHERE name <> '')
SELECT s.search_id, n.id, list(DISTINCT n.role ORDER BY n.role) AS roles
FROM s JOIN n ON n.name = s.q OR string_split(n.name, ' ')[-1] = s.q
WHERE s.q IS NOT NULL AND s.q <> ''
GROUP BY s.search_id, n.id
