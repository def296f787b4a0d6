SELECT numero_dex, count(DISTINCT nombre) AS formas, count(*) AS total_criaturas
FROM accepted_entities GROUP BY numero_dex ORDER BY total_criaturas DESC
