-- Gold: one row per current company with distinct partner documents, foreign flag and target flag.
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
),
partners_clean AS (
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
),
gold AS (
  SELECT c.cnpj, c.cod_porte,
    CAST(coalesce(m.qtde_socios, 0) AS BIGINT) AS qtde_socios,
    coalesce(m.flag_socio_estrangeiro, false) AS flag_socio_estrangeiro,
    (c.cod_porte = '03') AND (coalesce(m.qtde_socios, 0) > 1) AS doc_alvo
  FROM company_state c LEFT JOIN partner_metrics m ON c.cnpj = m.cnpj
)
SELECT cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo FROM gold
