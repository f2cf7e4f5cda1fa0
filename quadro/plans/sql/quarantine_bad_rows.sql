-- Company rows kept out of the load, with the first reason that applies.
WITH t AS (
  SELECT *, NULLIF(trim(cnpj, ' '), '') AS k,
    TRY_CAST(replace(replace(capital_social, '.', ''), ',', '.') AS DOUBLE) AS cap FROM companies_raw
)
SELECT cnpj, razao_social, natureza_juridica, qualificacao_responsavel, capital_social, cod_porte, dataCarga, ano_mes,
  CASE WHEN k IS NULL THEN 'missing_key'
       WHEN NOT regexp_full_match(k, '[0-9]{8}') THEN 'bad_key'
       ELSE 'bad_capital' END AS reason
FROM t
WHERE k IS NULL OR NOT regexp_full_match(k, '[0-9]{8}') OR (capital_social IS NOT NULL AND cap IS NULL)
