-- Index entries that differ from those at the start of 5 July 2021.
WITH at_that_time AS (
    SELECT DISTINCT doc_id, indexed_at, body FROM movie_docs AS d
    WHERE indexed_at = (SELECT max(indexed_at) FROM movie_docs AS o WHERE o.doc_id = d.doc_id AND o.indexed_at <= TIMESTAMPTZ '2021-07-05 00:00:00+00')
), latest AS (
    SELECT DISTINCT doc_id, body FROM movie_docs AS d
    WHERE indexed_at = (SELECT max(indexed_at) FROM movie_docs AS o WHERE o.doc_id = d.doc_id)
)
SELECT l.doc_id, CASE WHEN t.doc_id IS NULL THEN 'delete' ELSE 'index' END AS action, t.indexed_at, t.body
FROM latest AS l LEFT JOIN at_that_time AS t ON t.doc_id = l.doc_id
WHERE t.doc_id IS NULL OR t.body <> l.body
