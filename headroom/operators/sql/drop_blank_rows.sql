-- uses: white_space
SELECT * FROM data_sheets WHERE trim(array_to_string(cells, ''), (FROM white_space)) <> ''
