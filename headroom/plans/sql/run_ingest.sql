-- uses: export_combined_csv as loaded_records, file_load as raw_lines, unseen_rows
SELECT * FROM unseen_rows
