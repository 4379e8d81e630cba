-- uses: enrich_prices
SELECT if(grouping(resource_name) = 1, 'trend', 'spike') AS view, price_date, region AS region_name,
    commodity AS commodity_type, fuel, resource_name, plant_name, operator_owner, count(*) AS n_rows,
    avg(marginal_price) AS mean_price, min(marginal_price) AS min_price, max(marginal_price) AS max_price,
    count(spike_at) AS n_spikes, min(spike_at) AS first_spike_at, max(spike_at) AS last_spike_at
FROM (
    SELECT *, time_interval::DATE AS price_date, coalesce(region_name, '') AS region,
        coalesce(commodity_type, '') AS commodity, CASE WHEN marginal_price >= 5000 THEN time_interval END AS spike_at
    FROM enrich_prices
    WHERE time_interval IS NOT NULL AND isfinite(marginal_price)
)
GROUP BY price_date, region, commodity, fuel, GROUPING SETS ((), (resource_name, plant_name, operator_owner))
HAVING grouping(resource_name) = 1 OR count(spike_at) > 0
