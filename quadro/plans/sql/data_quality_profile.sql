-- Per month and company column: rows, NULLs, blanks and values lost in cleaning.
WITH cells AS (
  SELECT ano_mes, 'cnpj' AS column_name, cnpj AS v, trim(cnpj, ' ') = '' AS lost FROM companies_raw
  UNION ALL
  SELECT ano_mes, 'razao_social' AS column_name, razao_social AS v, false AS lost FROM companies_raw
  UNION ALL
  SELECT ano_mes, 'natureza_juridica' AS column_name, natureza_juridica AS v, TRY_CAST(regexp_replace(natureza_juridica, '[^0-9-]', '', 'g') AS INTEGER) IS NULL AS lost FROM companies_raw
  UNION ALL
  SELECT ano_mes, 'qualificacao_responsavel' AS column_name, qualificacao_responsavel AS v, TRY_CAST(regexp_replace(qualificacao_responsavel, '[^0-9-]', '', 'g') AS INTEGER) IS NULL AS lost FROM companies_raw
  UNION ALL
  SELECT ano_mes, 'capital_social' AS column_name, capital_social AS v, false AS lost FROM companies_raw
  UNION ALL
  SELECT ano_mes, 'cod_porte' AS column_name, cod_porte AS v, trim(cod_porte, ' ') = '' AS lost FROM companies_raw
)
SELECT ano_mes, column_name,
  CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS n_null,
  CAST(count(*) FILTER (WHERE v IS NOT NULL AND trim(v, ' ') = '') AS BIGINT) AS n_blank,
  CAST(count(*) FILTER (WHERE v IS NOT NULL AND lost) AS BIGINT) AS n_lost
FROM cells GROUP BY ano_mes, column_name
