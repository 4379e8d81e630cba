SELECT entry_id, resource_name, coalesce(COLUMNS(* EXCLUDE (entry_id, resource_name)), '') FROM resource_list
