-- Kaplan-Meier estimate of how long partners stay, from every cleaned partner row.
WITH cleaned AS (
  SELECT DISTINCT NULLIF(trim(cnpj, ' '), '') AS cnpj, regexp_replace(documento_socio, '[^0-9*]', '', 'g') AS document, CAST(trim(tipo_socio) AS INTEGER) AS kind, ano_mes
  FROM partners_raw
),
seen AS (SELECT cnpj, document, kind, min(ano_mes) AS entered, max(ano_mes) AS last_seen FROM cleaned WHERE cnpj IS NOT NULL GROUP BY ALL),
stays AS (
  SELECT entered, last_seen, (SELECT min(c.ano_mes) FROM cleaned c WHERE c.cnpj = seen.cnpj AND c.ano_mes > seen.last_seen) AS gone
  FROM seen WHERE entered > (SELECT min(c.ano_mes) FROM cleaned c WHERE c.cnpj = seen.cnpj)
),
lengths AS (
  SELECT date_diff('month', CAST(entered || '-01' AS DATE), CAST(COALESCE(gone, last_seen) || '-01' AS DATE)) AS months, gone IS NOT NULL AS ended FROM stays
),
steps AS (
  SELECT months, (SELECT count(*) FROM lengths l WHERE l.months >= lengths.months) AS at_risk, count(*) FILTER (ended) AS ended FROM lengths GROUP BY months
)
SELECT CAST(months AS INTEGER) AS months, at_risk, ended, product(1 - ended / at_risk) OVER (ORDER BY months) AS survival FROM steps WHERE ended > 0
