-- The raw fields of every fetch that is present, whether or not it is the latest.
-- uses: fetched_records, assessed_fetches
SELECT fetch_id, fetched_at, feed_id, file_date, line_no,
    known[list_position(names, 'time_interval')] AS time_interval,
    known[list_position(names, 'region_name')] AS region_name,
    known[list_position(names, 'commodity_type')] AS commodity_type,
    known[list_position(names, 'resource_type')] AS resource_type,
    known[list_position(names, 'resource_name')] AS resource_name,
    known[list_position(names, 'marginal_price')] AS marginal_price
FROM (
    SELECT *, [lower(heading) FOR heading IN headings] AS names, [
        CASE WHEN cell NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN cell END
        FOR cell IN cells
    ] AS known
    FROM assessed_fetches JOIN fetched_records USING (fetch_id)
    WHERE file_state = 'present' AND line_no > 0
)
