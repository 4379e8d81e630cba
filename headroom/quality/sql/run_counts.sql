-- uses: logged_lines as raw_lines, valid_lines, clean_rows, existing_keys, unseen_rows
SELECT
    (SELECT count(*) FROM price_lines) AS n_fetched,
    (SELECT count(*) FROM valid_lines) AS n_valid,
    (SELECT count(*) FROM clean_rows) AS n_clean,
    (SELECT count(*) FROM unseen_rows) AS n_new,
    (SELECT count(*) FROM stored_prices) AS n_stored,
    (SELECT count(*) FROM existing_keys) AS n_stored_keys,
    (SELECT max(time_interval) FROM existing_keys) AS latest_before,
    (SELECT max(time_interval) FROM (FROM existing_keys UNION ALL BY NAME FROM unseen_rows)) AS latest_after
