-- Changed films in (modified, id) order.
SELECT row_number() OVER (ORDER BY modified, id) AS seq, id, modified
FROM filmwork WHERE modified > TIMESTAMPTZ '2021-06-15 00:00:00+00'
