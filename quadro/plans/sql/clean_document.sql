-- Partner documents reduced to digits and asterisks.
SELECT raw_value, regexp_replace(raw_value, '[^0-9*]', '', 'g') AS result FROM (SELECT DISTINCT documento_socio AS raw_value FROM partners_raw)
