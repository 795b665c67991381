-- Changed films with page and position.
SELECT id, (seq - 1) // 100 + 1 AS page, (seq - 1) % 100 + 1 AS position, modified
FROM ({{change_order}}) AS o
