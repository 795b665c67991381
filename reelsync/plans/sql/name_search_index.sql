-- Normalised participant names of valid documents.
SELECT name, id, role, count(*) AS occurrences FROM (
    SELECT id, 'actor' AS role, unnest(actors_names) AS raw FROM ({{valid_documents}}) AS v
    UNION ALL SELECT id, 'writer', unnest(writers_names) FROM ({{valid_documents}}) AS v
    UNION ALL SELECT id, 'director', unnest(director) FROM ({{valid_documents}}) AS v
) AS e(id, role, raw), LATERAL (SELECT trim(regexp_replace(lower(raw), '\s+', ' ', 'g')) AS name)
WHERE raw IS NOT NULL
GROUP BY name, id, role
