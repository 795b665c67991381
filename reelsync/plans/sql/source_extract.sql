-- Per source table: rows, NULL ids, dangling bridge rows and links beyond their first copy.
WITH stats AS (
    SELECT 'filmwork' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_keys FROM filmwork
    UNION ALL SELECT 'person', count(*), count(*) FILTER (WHERE id IS NULL) FROM person
    UNION ALL SELECT 'genre', count(*), count(*) FILTER (WHERE id IS NULL) FROM genre
    UNION ALL SELECT 'person_filmwork', count(*), count(*) FILTER (WHERE id IS NULL) FROM person_filmwork
    UNION ALL SELECT 'genre_film_work', count(*), count(*) FILTER (WHERE id IS NULL) FROM genre_film_work
), dangling AS (
    SELECT table_name, count(*) AS dangling FROM ({{dangling_links}}) GROUP BY table_name
), duplicates AS (
    SELECT table_name, sum(copies - 1) AS duplicate_links FROM ({{duplicate_links}}) GROUP BY table_name
)
SELECT s.table_name, s.rows, s.null_keys, coalesce(d.dangling, 0) AS dangling,
       coalesce(u.duplicate_links, 0) AS duplicate_links
FROM stats s LEFT JOIN dangling d USING (table_name) LEFT JOIN duplicates u USING (table_name)
