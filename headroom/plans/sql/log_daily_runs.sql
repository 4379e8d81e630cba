-- uses: daily_refresh
SELECT run_no,
    (SELECT count(*) FROM loaded_records) AS n_fetched,
    (SELECT count(*) FROM clean_rows) AS n_clean,
    (SELECT count(*) FROM run_ingest WHERE run_no = 1) AS n_appended,
    greatest(
        (SELECT max(time_interval) FROM existing_keys), (SELECT max(time_interval) FROM run_ingest WHERE run_no = 2)
    ) AS latest_before,
    (SELECT count(*) FROM dimension) AS n_lookup,
    (SELECT count(*) FROM daily_refresh) AS n_published,
    (
        SELECT count(DISTINCT resource_name) FROM daily_refresh
        WHERE '' IN (plant_name, unit_generator, location, fuel, operator_owner)
    ) AS n_unmatched
FROM (VALUES (1), (2)) AS runs(run_no)
