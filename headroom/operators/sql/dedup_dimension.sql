-- uses: listed_entries
SELECT * FROM listed_entries QUALIFY entry_id = min(entry_id) OVER (PARTITION BY resource_key)
