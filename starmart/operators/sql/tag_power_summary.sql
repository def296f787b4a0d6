SELECT nombre_habilidad, count(*) AS total_criaturas, MEAN2(total_estadisticas) AS media_total_estadisticas,
  max(total_estadisticas) AS max_total_estadisticas
FROM entity_tags GROUP BY nombre_habilidad
