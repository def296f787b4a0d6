SELECT tipo_1 AS tipo_principal, COALESCE(tipo_2, 'Sin segundo tipo') AS tipo_secundario,
  count(*) AS total_criaturas, MEAN2(total_estadisticas) AS media_total_estadisticas
FROM accepted_entities GROUP BY 1, 2
