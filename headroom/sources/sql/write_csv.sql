SELECT * FROM price_lines
