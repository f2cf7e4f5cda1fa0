-- Company numbers trimmed of spaces, blanks made NULL.
SELECT raw_value, NULLIF(trim(raw_value, ' '), '') AS result FROM (SELECT DISTINCT cnpj AS raw_value FROM companies_raw)
