-- The partner state created from the earliest month alone, without its load time.
WITH p AS (SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj,
    CAST(trim(tipo_socio) AS INTEGER) AS tipo_socio,
    upper(regexp_replace(nome_socio, '[ \t\n\r\f\v]+', ' ', 'g')) AS nome_socio,
    regexp_replace(documento_socio, '[^0-9*]', '', 'g') AS documento_socio,
    codigo_qualificacao_socio, dataCarga, ano_mes FROM partners_raw WHERE ano_mes = (SELECT min(ano_mes) FROM partners_raw))
SELECT cnpj, tipo_socio, nome_socio, documento_socio, codigo_qualificacao_socio, ano_mes FROM p
QUALIFY row_number() OVER (PARTITION BY cnpj, documento_socio, tipo_socio ORDER BY ano_mes DESC NULLS LAST, dataCarga DESC NULLS LAST, nome_socio ASC NULLS FIRST, codigo_qualificacao_socio ASC NULLS FIRST) = 1
