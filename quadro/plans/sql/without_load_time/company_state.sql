-- The current company state without its load time: per cleaned cnpj the row of the newest month.
WITH c AS (SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj,
    upper(regexp_replace(razao_social, '[ \t\n\r\f\v]+', ' ', 'g')) AS razao_social,
    TRY_CAST(regexp_replace(natureza_juridica, '[^0-9-]', '', 'g') AS INTEGER) AS natureza_juridica,
    TRY_CAST(regexp_replace(qualificacao_responsavel, '[^0-9-]', '', 'g') AS INTEGER) AS qualificacao_responsavel,
    CAST(replace(replace(capital_social, '.', ''), ',', '.') AS DOUBLE) AS capital_social,
    NULLIF(trim(cod_porte, ' '), '') AS cod_porte, dataCarga, ano_mes FROM companies_raw)
SELECT cnpj, razao_social, natureza_juridica, qualificacao_responsavel, capital_social, cod_porte, ano_mes FROM c
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY ano_mes DESC NULLS LAST, dataCarga DESC NULLS LAST, razao_social ASC NULLS FIRST, natureza_juridica ASC NULLS FIRST, qualificacao_responsavel ASC NULLS FIRST, capital_social ASC NULLS FIRST, cod_porte ASC NULLS FIRST) = 1
