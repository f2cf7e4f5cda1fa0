-- Gold of every month, then each company's stretches of equal rows (brute force over months).
WITH months AS (
  SELECT m, row_number() OVER (ORDER BY m) AS n
  FROM (SELECT ano_mes AS m FROM companies_raw UNION SELECT ano_mes FROM partners_raw)
),
companies AS (SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj, NULLIF(trim(cod_porte, ' '), '') AS cod_porte, ano_mes FROM companies_raw),
state AS (
  SELECT m, n, cnpj, cod_porte FROM months JOIN companies ON ano_mes <= m WHERE cnpj IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m, cnpj ORDER BY ano_mes DESC, cod_porte DESC NULLS LAST) = 1
),
partners AS (
  SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj, CAST(trim(tipo_socio) AS INTEGER) AS tipo, regexp_replace(documento_socio, '[^0-9*]', '', 'g') AS document,
    regexp_replace(documento_socio, '[^0-9]', '', 'g') AS digits, ano_mes
  FROM partners_raw
),
metrics AS (
  SELECT m, cnpj, count(DISTINCT document) AS documents, bool_or(coalesce((tipo = 2 AND contains(digits, '999999')) OR digits = '99999999999999', false)) AS any_foreign
  FROM months JOIN partners ON ano_mes <= m GROUP BY m, cnpj
),
gold AS (
  SELECT m, n, cnpj, coalesce(documents, 0) AS qtde_socios, coalesce(any_foreign, false) AS flag_socio_estrangeiro,
    cod_porte = '03' AND coalesce(documents, 0) > 1 AS doc_alvo
  FROM state LEFT JOIN metrics USING (m, cnpj)
),
stretches AS (
  SELECT *, n - row_number() OVER (PARTITION BY cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo ORDER BY n) AS stretch FROM gold
)
SELECT cnpj, min(m) AS valid_from, CASE WHEN max(m) < (SELECT max(m) FROM months) THEN max(m) END AS valid_to,
  CAST(qtde_socios AS BIGINT) AS qtde_socios, flag_socio_estrangeiro, doc_alvo
FROM stretches GROUP BY cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo, stretch
