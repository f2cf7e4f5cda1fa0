-- Every company row cleaned and typed, without its load time.
SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj,
    upper(regexp_replace(razao_social, '[ \t\n\r\f\v]+', ' ', 'g')) AS razao_social,
    TRY_CAST(regexp_replace(natureza_juridica, '[^0-9-]', '', 'g') AS INTEGER) AS natureza_juridica,
    TRY_CAST(regexp_replace(qualificacao_responsavel, '[^0-9-]', '', 'g') AS INTEGER) AS qualificacao_responsavel,
    CAST(replace(replace(capital_social, '.', ''), ',', '.') AS DOUBLE) AS capital_social,
    NULLIF(trim(cod_porte, ' '), '') AS cod_porte, ano_mes FROM companies_raw
