-- Documents matching any and all terms of each text search.
WITH s AS (
    SELECT search_id, list_distinct(coalesce(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+'), [])) AS qt
    FROM search_log WHERE kind = 'text'
),
st AS (SELECT search_id, len(qt) AS terms, unnest(qt) AS term FROM s),
t AS (SELECT DISTINCT term, id FROM ({{text_analysis}})),
m AS (SELECT st.search_id, t.id, count(*) AS matched, any_value(st.terms) AS terms
      FROM st JOIN t ON t.term = st.term GROUP BY st.search_id, t.id)
SELECT s.search_id, len(s.qt) AS terms,
    coalesce((SELECT count(*) FROM m WHERE m.search_id = s.search_id), 0) AS hits_any,
    coalesce((SELECT count(*) FROM m WHERE m.search_id = s.search_id AND m.matched = m.terms), 0) AS hits_all
FROM s
