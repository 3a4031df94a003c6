-- The characters that trimming removes, as one text.
SELECT string_agg(chr(code::INT), '') AS blanks
FROM range(1, 12289) points(code)
WHERE regexp_matches(chr(code::INT), '[\t-\r\x{85}\p{Z}]')
