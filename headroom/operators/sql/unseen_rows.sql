-- uses: clean_rows, existing_keys
SELECT * FROM clean_rows ANTI JOIN existing_keys USING (time_interval, resource_name, commodity_type)
