-- Normalised queries whose searches found nothing.
WITH s AS (
    SELECT search_id, kind, searched_at, trim(regexp_replace(lower(query_text), '\s+', ' ', 'g')) AS query
    FROM search_log
),
h AS ({{search_hit_counts}}),
p AS (SELECT DISTINCT search_id FROM ({{participant_search}}))
SELECT kind, query, count(*) AS searches, max(searched_at) AS last_at FROM s
WHERE query IS NOT NULL AND query <> '' AND (
    (kind = 'text' AND search_id IN (SELECT search_id FROM h WHERE hits_any = 0))
    OR (kind = 'person' AND search_id NOT IN (SELECT search_id FROM p)))
GROUP BY kind, query
