-- Films changed after the initial floor.
SELECT * FROM filmwork WHERE modified > TIMESTAMPTZ '2021-06-15 00:00:00+00'
