-- Saved watermark against the current maximum, per source.
SELECT w.source, s.watermark AS saved, w.watermark AS high,
    coalesce(w.watermark IS NOT NULL AND (s.watermark IS NULL OR s.watermark < w.watermark), false) AS stale
FROM ({{source_watermarks}}) AS w
LEFT JOIN ({{checkpoint_state}}) AS s ON s.source = w.source
