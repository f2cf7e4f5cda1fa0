-- Changes of a company's share capital between consecutive months it appears in.
WITH companies_clean AS (
  SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj,
    upper(regexp_replace(razao_social, '[ \t\n\r\f\v]+', ' ', 'g')) AS razao_social,
    TRY_CAST(regexp_replace(natureza_juridica, '[^0-9-]', '', 'g') AS INTEGER) AS natureza_juridica,
    TRY_CAST(regexp_replace(qualificacao_responsavel, '[^0-9-]', '', 'g') AS INTEGER) AS qualificacao_responsavel,
    CAST(replace(replace(capital_social, '.', ''), ',', '.') AS DOUBLE) AS capital_social,
    NULLIF(trim(cod_porte, ' '), '') AS cod_porte, dataCarga, ano_mes FROM companies_raw
),
picks AS (
  SELECT * FROM companies_clean WHERE cnpj IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cnpj, ano_mes ORDER BY dataCarga DESC NULLS LAST, razao_social ASC NULLS FIRST,
    natureza_juridica ASC NULLS FIRST, qualificacao_responsavel ASC NULLS FIRST, capital_social ASC NULLS FIRST, cod_porte ASC NULLS FIRST) = 1
),
prev AS (
  SELECT cnpj, ano_mes, lag(ano_mes) OVER w AS previous_month, lag(capital_social) OVER w AS old_value, capital_social AS new_value
  FROM picks WINDOW w AS (PARTITION BY cnpj ORDER BY ano_mes)
)
SELECT * FROM prev WHERE previous_month IS NOT NULL AND old_value IS DISTINCT FROM new_value
