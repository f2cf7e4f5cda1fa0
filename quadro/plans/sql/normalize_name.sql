-- Partner names with white-space runs collapsed and upper-cased ('ß' spelled out first, as full case mapping does).
SELECT raw_value, upper(replace(regexp_replace(raw_value, '[ \t\n\r\f\v]+', ' ', 'g'), 'ß', 'ss')) AS result FROM (SELECT DISTINCT nome_socio AS raw_value FROM partners_raw)
