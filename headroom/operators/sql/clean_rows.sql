-- uses: winning_lines
SELECT time_interval, region_name, commodity_type, resource_type, resource_name, marginal_price, is_battery,
    'RSVMKT' AS source, 'https://market.example/reserve/' AS source_url, run_time AS ingested_at_utc
FROM winning_lines
