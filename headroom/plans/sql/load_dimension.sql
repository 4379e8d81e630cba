-- uses: white_space, tab_headers, select_best_table
SELECT translate(upper(resource_name), (FROM white_space), '') AS resource_key, *
FROM (
    SELECT
        coalesce(trim(body.cells[list_position(names, 'resource_name')], (FROM white_space)), '') AS resource_name,
        coalesce(trim(body.cells[list_position(names, 'plant_name')], (FROM white_space)), '') AS plant_name,
        coalesce(trim(body.cells[list_position(names, 'unit_generator')], (FROM white_space)), '') AS unit_generator,
        coalesce(trim(body.cells[list_position(names, 'location')], (FROM white_space)), '') AS location,
        coalesce(trim(body.cells[list_position(names, 'fuel')], (FROM white_space)), '') AS fuel,
        coalesce(trim(body.cells[list_position(names, 'operator_owner')], (FROM white_space)), '') AS operator_owner,
        book_id, row_no
    FROM select_best_table
    JOIN tab_headers USING (book_id, tab_index, header_row)
    JOIN lookup_sheets AS body USING (book_id, tab_index)
    WHERE verdict = 'ok' AND row_no > header_row
)
WHERE resource_name <> ''
QUALIFY row_number() OVER (
    PARTITION BY translate(upper(resource_name), (FROM white_space), '') ORDER BY book_id, row_no
) = 1
