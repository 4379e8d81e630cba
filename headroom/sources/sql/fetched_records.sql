-- The records of every good reply, as lists of values. The header has line_no 0.
WITH tokens AS (
    SELECT fetch_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT DISTINCT fetch_id, regexp_extract_all(
            regexp_replace(body, '^\x{FEFF}', '') || chr(13) || chr(10),
            '"([^"]|"")*"([^",\n][^,\n]*)?[,\n]|[^,\n]*[,\n]'
        ) AS found
        FROM daily_files
        WHERE http_status = 200 AND strlen(body) > 300
    )
), fields AS (
    SELECT fetch_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY fetch_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS record_no,
        regexp_extract(field, '(?s)^(")((?:[^"]|"")*)"([^"].*)?$', ['opening', 'inside', 'rest']) AS parts
    FROM tokens
)
SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY record_no) - 1 AS line_no,
    list(
        CASE WHEN parts.opening = '"' THEN replace(parts.inside, '""', '"') || parts.rest ELSE field END ORDER BY place
    ) AS cells,
    bool_or(starts_with(field, '"') AND parts.opening = '') AS is_unclosed
FROM fields
GROUP BY fetch_id, record_no
HAVING count(*) > 1 OR NOT bool_and(regexp_full_match(field, '[ \t]*'))
