-- For each load month M: Gold built from the rows up to M, summarised (brute force over months).
WITH months AS (SELECT DISTINCT ano_mes AS m FROM companies_raw),
companies_clean AS (
  SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj,
    upper(regexp_replace(razao_social, '[ \t\n\r\f\v]+', ' ', 'g')) AS razao_social,
    TRY_CAST(regexp_replace(natureza_juridica, '[^0-9-]', '', 'g') AS INTEGER) AS natureza_juridica,
    TRY_CAST(regexp_replace(qualificacao_responsavel, '[^0-9-]', '', 'g') AS INTEGER) AS qualificacao_responsavel,
    CAST(replace(replace(capital_social, '.', ''), ',', '.') AS DOUBLE) AS capital_social,
    NULLIF(trim(cod_porte, ' '), '') AS cod_porte, dataCarga, ano_mes FROM companies_raw
),
state AS (
  SELECT months.m, c.* FROM months JOIN companies_clean c ON c.ano_mes <= months.m
  QUALIFY row_number() OVER (PARTITION BY months.m, c.cnpj ORDER BY c.ano_mes DESC NULLS LAST, c.dataCarga DESC NULLS LAST, razao_social ASC NULLS FIRST, natureza_juridica ASC NULLS FIRST, qualificacao_responsavel ASC NULLS FIRST, capital_social ASC NULLS FIRST, cod_porte ASC NULLS FIRST) = 1
),
pc AS (
  SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj,
    CAST(trim(tipo_socio) AS INTEGER) AS tipo_socio,
    upper(regexp_replace(nome_socio, '[ \t\n\r\f\v]+', ' ', 'g')) AS nome_socio,
    regexp_replace(documento_socio, '[^0-9*]', '', 'g') AS documento_socio,
    codigo_qualificacao_socio, ano_mes FROM partners_raw
),
pm AS (
  SELECT months.m, p.cnpj, count(DISTINCT p.documento_socio) AS q,
    bool_or(coalesce(((p.tipo_socio = 2 AND contains(regexp_replace(p.documento_socio, '[^0-9]', '', 'g'), '999999')) OR regexp_replace(p.documento_socio, '[^0-9]', '', 'g') = '99999999999999'), false)) AS f
  FROM months JOIN pc p ON p.ano_mes <= months.m GROUP BY months.m, p.cnpj
),
g AS (
  SELECT s.m, s.cnpj, coalesce(pm.q, 0) AS q, coalesce(pm.f, false) AS f, (s.cod_porte = '03') AND (coalesce(pm.q, 0) > 1) AS t
  FROM state s LEFT JOIN pm ON s.m = pm.m AND s.cnpj = pm.cnpj
)
SELECT m AS ano_mes,
  CAST(count(*) AS BIGINT) AS n_companies,
  CAST(count(*) FILTER (WHERE t) AS BIGINT) AS n_targets,
  CAST(count(*) FILTER (WHERE f) AS BIGINT) AS n_foreign,
  CAST(count(*) FILTER (WHERE q = 0) AS BIGINT) AS n_partnerless
FROM g GROUP BY m
