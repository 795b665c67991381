-- Run summary of a first load.
SELECT count(*) AS read,
    count(*) FILTER (WHERE rating IS NOT NULL AND title IS NOT NULL) AS loaded,
    count(*) FILTER (WHERE rating IS NULL OR title IS NULL) AS rejected,
    (SELECT max(modified) FROM filmwork) AS cutoff
FROM filmwork WHERE modified > TIMESTAMPTZ '2021-06-15 00:00:00+00'
