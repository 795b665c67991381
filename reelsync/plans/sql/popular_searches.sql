-- Twenty most frequent normalised queries per kind.
SELECT kind, rank, query, searches FROM (
    SELECT kind, query, count(*) AS searches,
        row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, query ASC) AS rank
    FROM (SELECT kind, trim(regexp_replace(lower(query_text), '\s+', ' ', 'g')) AS query FROM search_log)
    WHERE query IS NOT NULL AND query <> ''
    GROUP BY kind, query
) WHERE rank <= 20
