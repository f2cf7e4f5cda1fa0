-- Per partner key: first and last month held, and whether the company's newest partner file holds it.
WITH pc AS (
  SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj,
    CAST(trim(tipo_socio) AS INTEGER) AS tipo_socio,
    upper(regexp_replace(nome_socio, '[ \t\n\r\f\v]+', ' ', 'g')) AS nome_socio,
    regexp_replace(documento_socio, '[^0-9*]', '', 'g') AS documento_socio,
    codigo_qualificacao_socio, ano_mes FROM partners_raw
),
keys AS (
  SELECT cnpj, documento_socio, tipo_socio, min(ano_mes) AS first_month, max(ano_mes) AS last_month
  FROM pc WHERE cnpj IS NOT NULL GROUP BY cnpj, documento_socio, tipo_socio
),
comp AS (SELECT cnpj, max(ano_mes) AS company_last_month FROM pc WHERE cnpj IS NOT NULL GROUP BY cnpj)
SELECT k.cnpj, k.documento_socio, k.tipo_socio, k.first_month, k.last_month, k.last_month = c.company_last_month AS still_present
FROM keys k JOIN comp c ON k.cnpj = c.cnpj
