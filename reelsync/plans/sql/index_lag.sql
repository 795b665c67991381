-- How far each indexed document trails its film row.
WITH newest AS (SELECT doc_id, max(indexed_at) AS indexed_at FROM movie_docs GROUP BY doc_id)
SELECT f.id, f.modified, n.indexed_at,
    coalesce(f.modified > n.indexed_at, false) AS behind,
    CASE WHEN f.modified > n.indexed_at THEN (epoch_us(f.modified) - epoch_us(n.indexed_at)) // 1000000 ELSE 0 END AS lag_seconds
FROM filmwork f JOIN newest n ON n.doc_id = f.id
