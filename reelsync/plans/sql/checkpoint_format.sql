-- Watermarks rendered as saved-state text.
SELECT CASE source WHEN 'filmwork' THEN 'last_modif_films' WHEN 'person' THEN 'last_modif_pers'
                   ELSE 'last_modif_genre' END AS state_key,
    watermark,
    strftime(watermark AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') || '+00:00' AS text
FROM ({{source_watermarks}}) AS w
