-- The time behind each distinct time_interval of raw_lines.
-- uses: white_space
SELECT written, CASE
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN try_strptime(t, '%Y-%m-%d')
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_strptime(replace(t[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
    WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4} \d\d?:\d\d') THEN try_strptime(t, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M')
        THEN try_strptime(t, '%m/%d/%Y %I:%M:%S %p')
END AS parsed
FROM (SELECT DISTINCT time_interval AS written, trim(time_interval, (FROM white_space)) AS t FROM raw_lines)
