-- Partner types read strictly as integers.
SELECT raw_value, CAST(trim(raw_value) AS INTEGER) AS result FROM (SELECT DISTINCT tipo_socio AS raw_value FROM partners_raw)
