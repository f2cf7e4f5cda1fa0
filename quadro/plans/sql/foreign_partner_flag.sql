-- Every partner row with whether the partner is foreign.
SELECT cnpj, raw_tipo AS tipo_socio, documento_socio,
  ((tipo_socio = 2 AND contains(regexp_replace(documento_socio, '[^0-9]', '', 'g'), '999999')) OR regexp_replace(documento_socio, '[^0-9]', '', 'g') = '99999999999999') AS is_foreign
FROM (SELECT cnpj, tipo_socio AS raw_tipo, CAST(trim(tipo_socio) AS INTEGER) AS tipo_socio, documento_socio FROM partners_raw)
