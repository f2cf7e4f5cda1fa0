SELECT cnpj, razao_social, natureza_juridica, qualificacao_responsavel, capital_social, cod_porte,
       min(dataCarga) AS dataCarga, ano_mes
FROM companies_raw
GROUP BY ALL
