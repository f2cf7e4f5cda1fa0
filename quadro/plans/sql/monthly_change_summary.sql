-- Per month: companies inserted, updated and unchanged relative to the state before the month.
WITH companies_clean AS (
  SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj,
    upper(regexp_replace(razao_social, '[ \t\n\r\f\v]+', ' ', 'g')) AS razao_social,
    TRY_CAST(regexp_replace(natureza_juridica, '[^0-9-]', '', 'g') AS INTEGER) AS natureza_juridica,
    TRY_CAST(regexp_replace(qualificacao_responsavel, '[^0-9-]', '', 'g') AS INTEGER) AS qualificacao_responsavel,
    CAST(replace(replace(capital_social, '.', ''), ',', '.') AS DOUBLE) AS capital_social,
    NULLIF(trim(cod_porte, ' '), '') AS cod_porte, dataCarga, ano_mes FROM companies_raw
),
rows AS (SELECT * FROM companies_clean WHERE cnpj IS NOT NULL),
picks AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY cnpj, ano_mes ORDER BY dataCarga DESC NULLS LAST, razao_social ASC NULLS FIRST,
    natureza_juridica ASC NULLS FIRST, qualificacao_responsavel ASC NULLS FIRST, capital_social ASC NULLS FIRST, cod_porte ASC NULLS FIRST) = 1
),
prev AS (
  SELECT cnpj, ano_mes,
    lag(ano_mes) OVER w AS prev_month,
    lag(razao_social) OVER w AS p1, lag(natureza_juridica) OVER w AS p2, lag(qualificacao_responsavel) OVER w AS p3,
    lag(capital_social) OVER w AS p4, lag(cod_porte) OVER w AS p5
  FROM picks WINDOW w AS (PARTITION BY cnpj ORDER BY ano_mes)
),
per_key AS (
  SELECT r.cnpj, r.ano_mes, max(prev.prev_month IS NULL) AS inserted,
    bool_or(NOT (r.razao_social IS NOT DISTINCT FROM prev.p1 AND r.natureza_juridica IS NOT DISTINCT FROM prev.p2
      AND r.qualificacao_responsavel IS NOT DISTINCT FROM prev.p3 AND r.capital_social IS NOT DISTINCT FROM prev.p4
      AND r.cod_porte IS NOT DISTINCT FROM prev.p5)) AS any_differs
  FROM rows r JOIN prev ON r.cnpj = prev.cnpj AND r.ano_mes = prev.ano_mes
  GROUP BY r.cnpj, r.ano_mes
)
SELECT ano_mes,
  CAST(count(*) FILTER (WHERE inserted) AS BIGINT) AS n_inserted,
  CAST(count(*) FILTER (WHERE NOT inserted AND any_differs) AS BIGINT) AS n_updated,
  CAST(count(*) FILTER (WHERE NOT inserted AND NOT any_differs) AS BIGINT) AS n_unchanged
FROM per_key GROUP BY ano_mes
