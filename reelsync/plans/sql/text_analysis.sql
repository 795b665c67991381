-- Terms of title and description of valid documents.
SELECT term, field, id, count(*) AS tf FROM (
    SELECT id, 'title' AS field, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS term FROM ({{valid_documents}}) AS v
    UNION ALL
    SELECT id, 'description', unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}]+')) FROM ({{valid_documents}}) AS v
) GROUP BY term, field, id
