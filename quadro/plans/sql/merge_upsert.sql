-- Upsert of 2025-01 companies into 2024-12's, keys compared with '='.
WITH month_rows AS (
  SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj, razao_social, cod_porte, ano_mes, dataCarga FROM companies_raw
),
target AS (
  SELECT cnpj, razao_social, cod_porte, ano_mes FROM month_rows WHERE ano_mes = '2024-12'
  QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY dataCarga DESC, razao_social ASC NULLS FIRST, cod_porte ASC NULLS FIRST) = 1
),
source AS (
  SELECT cnpj, razao_social, cod_porte, ano_mes FROM month_rows WHERE ano_mes = '2025-01'
  QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY dataCarga DESC, razao_social ASC NULLS FIRST, cod_porte ASC NULLS FIRST) = 1
)
SELECT * FROM source
UNION ALL
SELECT * FROM target t WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.cnpj = t.cnpj)
