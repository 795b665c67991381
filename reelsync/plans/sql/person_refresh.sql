-- Whole valid documents of films crediting a changed person.
SELECT v.* FROM ({{valid_documents}}) AS v WHERE v.id IN (SELECT film_id FROM ({{person_fanout}}))
