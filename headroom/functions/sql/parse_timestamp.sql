-- uses: logged_lines as raw_lines, parsed_times
SELECT line_id, time_interval, parsed FROM price_lines LEFT JOIN parsed_times ON written = time_interval
