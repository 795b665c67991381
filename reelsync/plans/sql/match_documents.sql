-- Valid documents matching any term of the example query.
WITH q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('Night  HARBOR'), '[\p{L}\p{N}]+')) AS term),
t AS ({{text_analysis}})
SELECT t.id, count(DISTINCT t.term) AS matched, (SELECT count(*) FROM q) AS terms
FROM t JOIN q ON q.term = t.term GROUP BY t.id
