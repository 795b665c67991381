-- Valid documents by exact title, then id.
SELECT row_number() OVER (ORDER BY title, id) AS seq, id, title FROM ({{valid_documents}}) AS v
