-- Partner documents' digits tested against the two nine patterns.
SELECT raw_value, d AS digits, contains(d, '999999') AS has_six_nines, d = '99999999999999' AS all_fourteen_nines
FROM (SELECT raw_value, regexp_replace(raw_value, '[^0-9]', '', 'g') AS d FROM (SELECT DISTINCT documento_socio AS raw_value FROM partners_raw))
