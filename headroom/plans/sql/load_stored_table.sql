-- uses: white_space, sheet_heads
WITH layouts(layout, names) AS (VALUES
    ('published', [
        'time_interval', 'resource_name', 'plant_name', 'marginal_price', 'unit_generator', 'fuel', 'commodity_type',
        'operator_owner', 'region_name', 'location', 'ingested_at_utc', 'source', 'source_url'
    ]),
    ('published_old', [
        'time_interval', 'resource_name', 'plant_name', 'marginal_price', 'unit_generator', 'fuel', 'commodity_type',
        'operator_owner', 'region_name', 'location', 'source', 'source_url', 'ingested_at_utc'
    ]),
    ('clean', [
        'time_interval', 'region_name', 'commodity_type', 'resource_type', 'resource_name', 'marginal_price',
        'is_battery', 'source', 'source_url', 'ingested_at_utc'
    ])
), data_rows AS (
    SELECT sheet_id, body.row_no, body.cells[:n_cells] AS kept, coalesce(names, plain) AS names
    FROM data_sheets AS body JOIN sheet_heads AS head USING (sheet_id) LEFT JOIN layouts USING (layout)
    WHERE layout <> 'unknown' AND NOT (layout = 'headed' AND body.row_no = head.row_no)
)
SELECT sheet_id, row_no,
    coalesce(kept[list_position(names, 'time_interval')], '') AS time_interval,
    coalesce(trim(kept[list_position(names, 'resource_name')], (FROM white_space)), '') AS resource_name,
    coalesce(kept[list_position(names, 'plant_name')], '') AS plant_name,
    coalesce(kept[list_position(names, 'marginal_price')], '') AS marginal_price,
    coalesce(kept[list_position(names, 'unit_generator')], '') AS unit_generator,
    coalesce(kept[list_position(names, 'fuel')], '') AS fuel,
    coalesce(kept[list_position(names, 'commodity_type')], '') AS commodity_type,
    coalesce(kept[list_position(names, 'operator_owner')], '') AS operator_owner,
    coalesce(kept[list_position(names, 'region_name')], '') AS region_name,
    coalesce(kept[list_position(names, 'location')], '') AS location,
    coalesce(kept[list_position(names, 'ingested_at_utc')], '') AS ingested_at_utc,
    coalesce(kept[list_position(names, 'source')], '') AS source,
    coalesce(kept[list_position(names, 'source_url')], '') AS source_url,
    coalesce(kept[list_position(names, 'resource_type')], '') AS resource_type,
    coalesce(kept[list_position(names, 'is_battery')], '') AS is_battery,
    coalesce(translate(upper(kept[list_position(names, 'resource_name')]), (FROM white_space), ''), '') AS resource_key
FROM data_rows
WHERE trim(array_to_string(kept, ''), (FROM white_space)) <> ''
