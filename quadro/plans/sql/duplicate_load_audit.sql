-- Per month: load runs, rows, distinct business rows and repeated rows.
WITH d AS (
  SELECT ano_mes, count(*) AS n FROM companies_raw
  GROUP BY ano_mes, cnpj, razao_social, natureza_juridica, qualificacao_responsavel, capital_social, cod_porte
),
r AS (SELECT ano_mes, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct FROM d GROUP BY ano_mes),
runs AS (SELECT ano_mes, CAST(count(DISTINCT dataCarga) AS BIGINT) AS n_runs FROM companies_raw GROUP BY ano_mes)
SELECT r.ano_mes, runs.n_runs, r.n_rows, r.n_distinct, r.n_rows - r.n_distinct AS n_repeated
FROM r JOIN runs ON r.ano_mes = runs.ano_mes
