-- Known role to credited names, per film.
SELECT id, MAP(['actor', 'writer', 'director'], [actors_names, writers_names, director]) AS roles
FROM ({{film_documents}}) AS d
