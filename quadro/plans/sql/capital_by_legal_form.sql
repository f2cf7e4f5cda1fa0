-- Share capital of current companies per legal-form code.
WITH companies_clean AS (
  SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj,
    upper(regexp_replace(razao_social, '[ \t\n\r\f\v]+', ' ', 'g')) AS razao_social,
    TRY_CAST(regexp_replace(natureza_juridica, '[^0-9-]', '', 'g') AS INTEGER) AS natureza_juridica,
    TRY_CAST(regexp_replace(qualificacao_responsavel, '[^0-9-]', '', 'g') AS INTEGER) AS qualificacao_responsavel,
    CAST(replace(replace(capital_social, '.', ''), ',', '.') AS DOUBLE) AS capital_social,
    NULLIF(trim(cod_porte, ' '), '') AS cod_porte,
    dataCarga, ano_mes
  FROM companies_raw
),
company_state AS (
  SELECT * FROM companies_clean
  QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY ano_mes DESC NULLS LAST, dataCarga DESC NULLS LAST, razao_social ASC NULLS FIRST, natureza_juridica ASC NULLS FIRST, qualificacao_responsavel ASC NULLS FIRST, capital_social ASC NULLS FIRST, cod_porte ASC NULLS FIRST) = 1
)
SELECT natureza_juridica,
  CAST(count(*) AS BIGINT) AS n_companies,
  CAST(count(capital_social) AS BIGINT) AS n_with_capital,
  sum(capital_social) AS total_capital,
  avg(capital_social) AS avg_capital,
  max(capital_social) AS max_capital
FROM company_state GROUP BY natureza_juridica
