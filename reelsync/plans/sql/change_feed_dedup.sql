-- Each logged change once.
SELECT DISTINCT * FROM content_changes
