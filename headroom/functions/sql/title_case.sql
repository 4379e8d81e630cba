-- uses: logged_lines as raw_lines, titled_texts
SELECT line_id, resource_type, titled FROM price_lines LEFT JOIN titled_texts ON written = resource_type
