-- The 2025-09 company rows that replaced the 2024-05 ones.
SELECT * FROM companies_raw WHERE ano_mes = '2025-09'
