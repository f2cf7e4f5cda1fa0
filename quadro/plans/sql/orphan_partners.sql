-- Companies with partner rows that no company file holds.
WITH p AS (
  SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj, regexp_replace(documento_socio, '[^0-9*]', '', 'g') AS doc, ano_mes
  FROM partners_raw
),
known AS (SELECT DISTINCT NULLIF(trim(cnpj, ' '), '') AS cnpj FROM companies_raw)
SELECT cnpj, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT doc) AS BIGINT) AS n_documents,
  min(ano_mes) AS first_month, max(ano_mes) AS last_month
FROM p
WHERE cnpj IS NOT NULL AND cnpj NOT IN (SELECT cnpj FROM known WHERE cnpj IS NOT NULL)
GROUP BY cnpj
