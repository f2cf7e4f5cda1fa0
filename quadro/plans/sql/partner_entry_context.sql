-- Each company's newest known name, capital and size up to the month in which a new partner entered.
WITH partners AS (
  SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj, regexp_replace(documento_socio, '[^0-9*]', '', 'g') AS documento_socio, CAST(trim(tipo_socio) AS INTEGER) AS tipo_socio, ano_mes
  FROM partners_raw
),
firsts AS (SELECT cnpj, min(ano_mes) AS first_month FROM partners GROUP BY cnpj),
keys AS (SELECT cnpj, documento_socio, tipo_socio, min(ano_mes) AS entered FROM partners WHERE cnpj IS NOT NULL GROUP BY cnpj, documento_socio, tipo_socio),
entries AS (SELECT keys.* FROM keys JOIN firsts USING (cnpj) WHERE entered > first_month),
companies AS (
  SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj, ano_mes, upper(regexp_replace(razao_social, '[ \t\n\r\f\v]+', ' ', 'g')) AS razao_social,
    CAST(replace(replace(capital_social, '.', ''), ',', '.') AS DOUBLE) AS capital_social, NULLIF(trim(cod_porte, ' '), '') AS cod_porte
  FROM companies_raw
),
states AS (
  SELECT * FROM companies WHERE cnpj IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cnpj, ano_mes ORDER BY razao_social DESC NULLS LAST, capital_social DESC NULLS LAST, cod_porte DESC NULLS LAST) = 1
)
SELECT e.cnpj, documento_socio, tipo_socio, entered, s.ano_mes AS company_month, razao_social, capital_social, cod_porte
FROM entries e ASOF LEFT JOIN states s ON e.cnpj = s.cnpj AND e.entered >= s.ano_mes
