-- Latest modified and row count of each source table.
SELECT 'filmwork' AS source, max(modified) AS watermark, count(*) AS rows FROM filmwork
UNION ALL SELECT 'person', max(modified), count(*) FROM person
UNION ALL SELECT 'genre', max(modified), count(*) FROM genre
