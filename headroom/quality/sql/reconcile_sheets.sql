-- uses: white_space, load_stored_table as raw_lines, parsed_times, parsed_prices, comparable_prices
SELECT sheet_id, count(*) AS n_rows, count(*) FILTER (outcome = 'unreadable') AS n_unreadable,
    count(*) FILTER (outcome = 'absent') AS n_absent, count(*) FILTER (outcome = 'equal') AS n_equal,
    count(*) FILTER (outcome = 'different') AS n_different
FROM (
    SELECT sheet_id, CASE
        WHEN time_interval IS NULL OR price IS NULL OR '' IN (resource_name, commodity_type) THEN 'unreadable'
        WHEN known IS NULL THEN 'absent'
        WHEN list_contains(known, price) THEN 'equal'
        ELSE 'different'
    END AS outcome
    FROM (
        SELECT sheet_id, times.parsed AS time_interval, resource_name,
            trim(commodity_type, (FROM white_space)) AS commodity_type, prices.parsed AS price
        FROM raw_lines
        LEFT JOIN parsed_times AS times ON times.written = raw_lines.time_interval
        LEFT JOIN parsed_prices AS prices ON prices.written = marginal_price
    )
    LEFT JOIN (
        SELECT time_interval, resource_name, commodity_type, list(marginal_price) AS known
        FROM comparable_prices
        GROUP BY ALL
    ) USING (time_interval, resource_name, commodity_type)
)
GROUP BY sheet_id
