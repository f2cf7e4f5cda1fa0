-- The 100 corporate partner documents held in the most distinct companies.
WITH d AS (
  SELECT regexp_replace(documento_socio, '[^0-9]', '', 'g') AS documento_socio, NULLIF(trim(cnpj, ' '), '') AS cnpj
  FROM partners_raw
),
counts AS (
  SELECT documento_socio, CAST(count(DISTINCT cnpj) AS BIGINT) AS n_companies
  FROM d
  WHERE cnpj IS NOT NULL AND length(documento_socio) = 14 AND documento_socio <> '99999999999999'
  GROUP BY documento_socio
)
SELECT documento_socio, n_companies,
  CAST(row_number() OVER (ORDER BY n_companies DESC, documento_socio ASC) AS INTEGER) AS rank_no
FROM counts
ORDER BY n_companies DESC, documento_socio ASC
LIMIT 100
