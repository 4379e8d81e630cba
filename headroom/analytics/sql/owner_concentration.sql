-- uses: priced_rows, dedup_dimension
SELECT month_start, region_name, commodity_type, sum(n)::BIGINT AS n_rows, count(*) AS n_owners,
    sum(share * share) AS concentration, first(owner ORDER BY n DESC, owner) AS top_owner, max(share) AS top_share
FROM (
    SELECT month_start, region_name, commodity_type, upper(operator_owner) AS owner, count(*) AS n,
        n / sum(n) OVER (PARTITION BY month_start, region_name, commodity_type) AS share
    FROM priced_rows JOIN dedup_dimension USING (resource_key)
    WHERE operator_owner <> ''
    GROUP BY 1, 2, 3, 4
)
GROUP BY ALL
