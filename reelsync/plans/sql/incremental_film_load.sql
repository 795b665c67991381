-- Valid documents of films changed after the film interval start.
SELECT v.* FROM ({{valid_documents}}) AS v JOIN filmwork f ON f.id = v.id
WHERE f.modified > TIMESTAMPTZ '2021-07-02 11:45:10.25+00'
