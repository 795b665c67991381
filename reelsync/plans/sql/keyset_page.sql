-- First page after the cursor (floor, '').
SELECT row_number() OVER (ORDER BY modified, id) AS rank, id, modified FROM (
    SELECT id, modified FROM filmwork
    WHERE modified > TIMESTAMPTZ '2021-06-15 00:00:00+00'
       OR (modified = TIMESTAMPTZ '2021-06-15 00:00:00+00' AND id > '')
    ORDER BY modified, id LIMIT 100)
