-- uses: priced_rows
SELECT region_name, commodity_type, pct, n_rows, prices[(pct * n_rows + 99) // 100] AS marginal_price
FROM (
    SELECT region_name, commodity_type, count(*) AS n_rows, list(marginal_price ORDER BY marginal_price DESC) AS prices,
        unnest(range(1, 101))::INT AS pct
    FROM priced_rows
    GROUP BY region_name, commodity_type
)
