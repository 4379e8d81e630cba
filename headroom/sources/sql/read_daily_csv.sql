-- uses: usable_records, present_files
SELECT * EXCLUDE (fetch_id, fetched_at) FROM usable_records SEMI JOIN present_files USING (fetch_id)
