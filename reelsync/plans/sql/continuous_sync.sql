-- Valid documents of every film the feed touches.
SELECT v.* FROM ({{valid_documents}}) AS v WHERE v.id IN (SELECT film_id FROM ({{stream_affected_films}}))
