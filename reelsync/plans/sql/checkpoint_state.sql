-- Newest saved value per state key, parsed.
SELECT state_key,
    CASE state_key WHEN 'last_modif_films' THEN 'filmwork' WHEN 'last_modif_pers' THEN 'person'
                   WHEN 'last_modif_genre' THEN 'genre' END AS source,
    raw, saved_at,
    CASE WHEN raw IN ('', 'False', 'None') THEN NULL
         ELSE try_strptime(raw, ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z']) END AS watermark
FROM (SELECT state_key, arg_max(state_value, saved_at) AS raw, max(saved_at) AS saved_at
      FROM sync_checkpoints GROUP BY state_key)
