-- Every (film, change) pair; a film is stale if changes were missed after the last one that a cycle saw.
WITH changes AS (
    SELECT DISTINCT change_id, source, entity_id, modified, to_timestamp(ceil(epoch_us(committed) / 900000000.0) * 900) AS cycle FROM content_changes
), judged AS (
    SELECT *, max(modified) OVER (PARTITION BY source ORDER BY cycle RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS watermark FROM changes
), links AS (
    SELECT 'filmwork' AS source, id AS entity_id, id AS film_id FROM filmwork
    UNION SELECT 'person', person_id, film_work_id FROM person_filmwork
    UNION SELECT 'genre', genre_id, film_work_id FROM genre_film_work
), pairs AS (
    SELECT film_id, change_id, cycle, watermark, modified, coalesce(modified <= watermark, false) AS missed
    FROM judged JOIN links USING (source, entity_id) WHERE film_id IN (SELECT id FROM filmwork)
), seen AS (
    SELECT film_id, max(cycle) AS last_seen FROM pairs WHERE NOT missed GROUP BY film_id
)
SELECT film_id, min(cycle) AS stale_since, count(DISTINCT change_id) AS missed,
       max((epoch_us(watermark) - epoch_us(modified)) // 1000000) AS lookback_seconds
FROM pairs LEFT JOIN seen USING (film_id) WHERE missed AND (last_seen IS NULL OR cycle > last_seen) GROUP BY film_id
