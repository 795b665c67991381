-- Distinct changes and entities per 15-minute window of arrival.
SELECT time_bucket(INTERVAL '15 minutes', committed) AS window_start, source,
    count(DISTINCT change_id) AS changes, count(DISTINCT entity_id) AS entities
FROM content_changes GROUP BY 1, 2
