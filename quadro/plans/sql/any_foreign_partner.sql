-- Whether any partner row of a company is foreign.
WITH partners_clean AS (
  SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj,
    CAST(trim(tipo_socio) AS INTEGER) AS tipo_socio,
    upper(regexp_replace(nome_socio, '[ \t\n\r\f\v]+', ' ', 'g')) AS nome_socio,
    regexp_replace(documento_socio, '[^0-9*]', '', 'g') AS documento_socio,
    codigo_qualificacao_socio, dataCarga, ano_mes
  FROM partners_raw
),
partner_metrics AS (
  SELECT cnpj,
    count(DISTINCT documento_socio) AS qtde_socios,
    bool_or(coalesce(((tipo_socio = 2 AND contains(regexp_replace(documento_socio, '[^0-9]', '', 'g'), '999999')) OR regexp_replace(documento_socio, '[^0-9]', '', 'g') = '99999999999999'), false)) AS flag_socio_estrangeiro
  FROM partners_clean GROUP BY cnpj
)
SELECT cnpj, flag_socio_estrangeiro FROM partner_metrics
