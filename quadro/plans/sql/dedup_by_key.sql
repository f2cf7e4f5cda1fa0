-- One raw partner row per raw key, NULL keys equal, by a fixed order.
SELECT cnpj, tipo_socio, nome_socio, documento_socio, codigo_qualificacao_socio, dataCarga, ano_mes
FROM partners_raw
QUALIFY row_number() OVER (
  PARTITION BY cnpj, documento_socio, tipo_socio
  ORDER BY ano_mes DESC NULLS LAST, dataCarga DESC NULLS LAST, nome_socio ASC NULLS FIRST, codigo_qualificacao_socio ASC NULLS FIRST
) = 1
