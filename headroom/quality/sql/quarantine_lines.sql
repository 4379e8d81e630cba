-- uses: logged_lines as raw_lines, standardized_lines, winning_lines
SELECT DISTINCT price_lines.* EXCLUDE (fetched_at), reason, winner_line_id
FROM price_lines JOIN (
    SELECT line.line_id, CASE
        WHEN line.time_interval IS NULL THEN 'bad_time'
        WHEN line.resource_name IS NULL THEN 'no_resource'
        WHEN line.commodity_type IS NULL THEN 'no_commodity'
        WHEN line.marginal_price IS NULL THEN 'bad_price'
        ELSE 'duplicate_key'
    END AS reason, CASE WHEN reason = 'duplicate_key' THEN winner.line_id END AS winner_line_id
    FROM standardized_lines AS line
    LEFT JOIN winning_lines AS winner USING (time_interval, resource_name, commodity_type)
) USING (line_id)
WHERE line_id NOT IN (SELECT line_id FROM winning_lines)
