-- uses: compact_stored_prices, merge_price_corrections
SELECT table_name, kept.time_interval, kept.resource_name, kept.commodity_type,
    CASE WHEN table_name = 'prices' OR isfinite(coalesce(new_price, kept.marginal_price))
        THEN coalesce(new_price, kept.marginal_price)
    END AS marginal_price
FROM (SELECT *, unnest(['prices', 'published']) AS table_name FROM compact_stored_prices) AS kept
LEFT JOIN merge_price_corrections USING (row_id)
