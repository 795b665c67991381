-- Genres modified after the genre interval start.
SELECT id, name, modified FROM genre WHERE modified > TIMESTAMPTZ '2021-06-01 00:00:00+00'
