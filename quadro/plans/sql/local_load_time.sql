-- Load instants as São Paulo wall-clock time.
SELECT raw_value, timezone('America/Sao_Paulo', raw_value) AS result FROM (SELECT DISTINCT dataCarga AS raw_value FROM companies_raw)
