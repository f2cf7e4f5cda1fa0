-- Legal-form codes read leniently as integers.
SELECT raw_value, TRY_CAST(regexp_replace(raw_value, '[^0-9-]', '', 'g') AS INTEGER) AS result FROM (SELECT DISTINCT natureza_juridica AS raw_value FROM companies_raw)
