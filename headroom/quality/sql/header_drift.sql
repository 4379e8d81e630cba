-- uses: assessed_fetches, present_files
SELECT feed_id, array_to_string(headings, '|') AS header_text, n_files, first_date, last_date,
    coalesce(array_to_string(missing, ','), '') AS missing_columns, (len(headings) - 6 + len(missing))::INT AS n_extra
FROM (
    SELECT *, [
        name
        FOR name IN [
            'commodity_type', 'marginal_price', 'region_name', 'resource_name', 'resource_type', 'time_interval'
        ]
        IF NOT list_contains([lower(heading) FOR heading IN headings], name)
    ] AS missing
    FROM (
        SELECT feed_id, headings, count(*) AS n_files, min(file_date) AS first_date, max(file_date) AS last_date
        FROM assessed_fetches SEMI JOIN present_files USING (fetch_id)
        GROUP BY ALL
    )
)
