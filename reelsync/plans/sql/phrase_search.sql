-- Documents whose title or description holds the words of a text search as a phrase.
WITH s AS (
    SELECT regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+') AS words FROM search_log WHERE kind = 'text'
),
p AS (SELECT array_to_string(words, ' ') AS phrase, any_value(words) AS words, count(*) AS searches FROM s WHERE len(words) > 1 GROUP BY 1),
d AS (
    SELECT id, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS title,
        coalesce(regexp_extract_all(lower(description), '[\p{L}\p{N}]+'), []) AS description
    FROM ({{valid_documents}}) AS v
),
f AS (SELECT *, ' ' || array_to_string(title, ' ') || ' ' AS t, ' ' || array_to_string(description, ' ') || ' ' AS x FROM d),
h AS (
    SELECT phrase, id, searches,
        len(list_filter(range(1, len(title) + 1), lambda i: title[i : i + len(words) - 1] = words)) AS title_hits,
        len(list_filter(range(1, len(description) + 1), lambda i: description[i : i + len(words) - 1] = words)) AS description_hits
    FROM p JOIN f ON contains(t, ' ' || phrase || ' ') OR contains(x, ' ' || phrase || ' ')
)
SELECT phrase, id, searches, title_hits, description_hits FROM h
