-- uses: keyed_prices, listed_entries
SELECT resource_key, coalesce(n_entries, 0) AS n_entries, coalesce(n_rows, 0) AS n_rows,
    coalesce(n_spellings, 0) AS n_spellings, usual_spelling, first_seen, last_seen
FROM (SELECT resource_key, count(*) AS n_entries FROM listed_entries GROUP BY ALL)
FULL JOIN (
    SELECT resource_key, count(*) AS n_rows, count(DISTINCT resource_name) AS n_spellings,
        first(resource_name ORDER BY n DESC, resource_name) AS usual_spelling,
        min(time_interval) AS first_seen, max(time_interval) AS last_seen
    FROM (SELECT *, count(*) OVER (PARTITION BY resource_name) AS n FROM keyed_prices WHERE resource_key <> '')
    GROUP BY ALL
) USING (resource_key)
