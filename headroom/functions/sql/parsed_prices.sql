-- The number behind each distinct marginal_price of raw_lines.
-- uses: white_space
SELECT written, p::DOUBLE AS parsed
FROM (SELECT DISTINCT marginal_price AS written, trim(marginal_price, (FROM white_space)) AS p FROM raw_lines)
WHERE regexp_full_match(p, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
