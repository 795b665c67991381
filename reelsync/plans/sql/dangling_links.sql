-- Bridge rows with a missing film, person or genre; a NULL reference matches no row.
SELECT * FROM (
    SELECT 'person_filmwork' AS table_name, b.id AS link_id,
        list_filter([CASE WHEN NOT EXISTS (SELECT 1 FROM filmwork f WHERE f.id = b.film_work_id) THEN 'film' END,
                     CASE WHEN NOT EXISTS (SELECT 1 FROM person p WHERE p.id = b.person_id) THEN 'person' END],
                    lambda x: x IS NOT NULL) AS missing
    FROM person_filmwork b
    UNION ALL
    SELECT 'genre_film_work', b.id,
        list_filter([CASE WHEN NOT EXISTS (SELECT 1 FROM filmwork f WHERE f.id = b.film_work_id) THEN 'film' END,
                     CASE WHEN NOT EXISTS (SELECT 1 FROM genre g WHERE g.id = b.genre_id) THEN 'genre' END],
                    lambda x: x IS NOT NULL)
    FROM genre_film_work b
) WHERE len(missing) > 0
