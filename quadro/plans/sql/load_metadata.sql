-- Company rows re-stamped with load instant 2026-01-10 12:00 UTC and month 2026-01.
SELECT cnpj, razao_social, natureza_juridica, qualificacao_responsavel, capital_social, cod_porte,
  TIMESTAMPTZ '2026-01-10 12:00:00+00' AS dataCarga, '2026-01' AS ano_mes
FROM companies_raw
