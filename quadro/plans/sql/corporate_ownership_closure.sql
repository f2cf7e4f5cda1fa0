-- Every (company, owner) reachable through corporate partners, with the shortest chain length.
-- Brute force: chains are followed up to as many steps as there are edges, then the shortest kept.
WITH RECURSIVE edges AS (
  SELECT DISTINCT cnpj, substr(d, 1, 8) AS owner_cnpj FROM (
    SELECT NULLIF(trim(cnpj, ' '), '') AS cnpj, replace(regexp_replace(documento_socio, '[^0-9*]', '', 'g'), '*', '') AS d
    FROM partners_raw)
  WHERE cnpj IS NOT NULL AND regexp_full_match(d, '[0-9]{14}') AND d <> '99999999999999'
),
reach(cnpj, owner_cnpj, depth) AS (
  SELECT cnpj, owner_cnpj, 1 FROM edges
  UNION
  SELECT r.cnpj, e.owner_cnpj, r.depth + 1 FROM reach r JOIN edges e ON r.owner_cnpj = e.cnpj
  WHERE r.depth < (SELECT count(*) FROM edges)
)
SELECT cnpj, owner_cnpj, CAST(min(depth) AS INTEGER) AS depth FROM reach GROUP BY cnpj, owner_cnpj
