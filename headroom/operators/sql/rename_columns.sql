SELECT entry_id, resource_name, plant_name AS "Plant name", unit_generator AS "unit/generator",
    location AS "Location", fuel, operator_owner AS "operator/owner"
FROM resource_list
