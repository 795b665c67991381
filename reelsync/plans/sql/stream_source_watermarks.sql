-- Running high-water mark per source.
SELECT source, max(modified) AS watermark, max(committed) AS last_committed, count(DISTINCT change_id) AS changes
FROM content_changes GROUP BY source
