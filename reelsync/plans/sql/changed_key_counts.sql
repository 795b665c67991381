-- Changed keys and affected films per source.
WITH st AS (SELECT source, watermark FROM ({{checkpoint_state}}) AS s),
a AS ({{affected_films}})
SELECT 'filmwork' AS source,
    (SELECT count(*) FROM filmwork WHERE modified IS NOT NULL AND
        ((SELECT watermark FROM st WHERE source = 'filmwork') IS NULL OR modified > (SELECT watermark FROM st WHERE source = 'filmwork'))) AS changed,
    (SELECT count(*) FROM a WHERE by_film) AS affected_films
UNION ALL
SELECT 'person',
    (SELECT count(*) FROM person WHERE modified IS NOT NULL AND
        ((SELECT watermark FROM st WHERE source = 'person') IS NULL OR modified > (SELECT watermark FROM st WHERE source = 'person'))),
    (SELECT count(*) FROM a WHERE by_person)
UNION ALL
SELECT 'genre',
    (SELECT count(*) FROM genre WHERE modified IS NOT NULL AND
        ((SELECT watermark FROM st WHERE source = 'genre') IS NULL OR modified > (SELECT watermark FROM st WHERE source = 'genre'))),
    (SELECT count(*) FROM a WHERE by_genre)
