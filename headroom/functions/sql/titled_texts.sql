-- Each distinct commodity and resource type of raw_lines, title-cased.
SELECT written, coalesce(array_to_string(
    [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(written, '\pL+|\PL+')], ''
), '') AS titled
FROM (SELECT commodity_type AS written FROM raw_lines UNION SELECT resource_type FROM raw_lines)
