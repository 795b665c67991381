-- Changes committed after the 15-minute cycle that should have seen them.
WITH c AS (SELECT DISTINCT * FROM content_changes),
e AS (SELECT *, epoch_us(committed) AS cu, epoch_us(modified) AS mu FROM c)
SELECT change_id, source, entity_id, modified, committed, (cu - mu) // 1000000 AS delay_seconds
FROM e WHERE ((cu + 899999999) // 900000000) > ((mu + 899999999) // 900000000)
