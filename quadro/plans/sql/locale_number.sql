-- Share capital read from Brazilian notation.
SELECT raw_value, CAST(replace(replace(raw_value, '.', ''), ',', '.') AS DOUBLE) AS result FROM (SELECT DISTINCT capital_social AS raw_value FROM companies_raw)
