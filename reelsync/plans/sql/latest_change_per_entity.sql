-- Newest change per changed row.
SELECT source, entity_id, max(modified) AS last_modified, max(committed) AS last_committed,
    count(DISTINCT change_id) AS changes
FROM content_changes GROUP BY source, entity_id
