-- uses: logged_lines as raw_lines, valid_lines
SELECT time_interval, resource_name, commodity_type, (row_number() OVER versions)::INT AS version_no,
    marginal_price, line_id, fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM (
    SELECT * FROM (
        SELECT * FROM valid_lines WHERE isfinite(marginal_price)
        QUALIFY row_number() OVER (
            PARTITION BY time_interval, resource_name, commodity_type, fetched_at ORDER BY line_id DESC
        ) = 1
    )
    QUALIFY marginal_price IS DISTINCT FROM
        lag(marginal_price) OVER (PARTITION BY time_interval, resource_name, commodity_type ORDER BY fetched_at)
)
WINDOW versions AS (PARTITION BY time_interval, resource_name, commodity_type ORDER BY fetched_at)
