-- uses: tab_headers
WITH RECURSIVE naming AS (
    SELECT book_id, tab_index, cells, plain, names, []::VARCHAR[] AS given FROM tab_headers
    UNION ALL
    SELECT book_id, tab_index, cells, plain, names, list_append(given, [
        candidate
        FOR candidate IN [names[len(given) + 1] || if(n = 0, '', '_' || n) FOR n IN range(len(given) + 1)]
        IF NOT list_contains(given, candidate)
    ][1])
    FROM naming
    WHERE len(given) < len(names)
)
SELECT book_id, tab_index, (len(given) - 1)::INT AS column_no, coalesce(cells[len(given)], '') AS heading,
    plain[len(given)] AS normalized_name, given[-1] AS column_name
FROM naming
WHERE len(given) > 0
