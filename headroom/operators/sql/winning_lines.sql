-- uses: valid_lines
SELECT * FROM valid_lines
QUALIFY row_number() OVER (
    PARTITION BY time_interval, resource_name, commodity_type
    ORDER BY load_order, region_name NULLS LAST, input_order
) = 1
