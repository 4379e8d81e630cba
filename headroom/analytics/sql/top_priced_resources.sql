-- uses: priced_rows, dedup_dimension
SELECT price_date, commodity_type,
    (row_number() OVER (PARTITION BY price_date, commodity_type ORDER BY peak_price DESC, resource_key))::INT
        AS price_rank,
    resource_key, peak_price, peak_at, coalesce(plant_name, '') AS plant_name, coalesce(fuel, '') AS fuel,
    coalesce(operator_owner, '') AS operator_owner
FROM (
    SELECT price_date, commodity_type, resource_key, max(marginal_price) AS peak_price,
        first(time_interval ORDER BY marginal_price DESC, time_interval) AS peak_at
    FROM priced_rows
    WHERE resource_key <> ''
    GROUP BY ALL
)
LEFT JOIN dedup_dimension USING (resource_key)
QUALIFY price_rank <= 10
