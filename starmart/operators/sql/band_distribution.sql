SELECT nombre_nivel, count(*) AS total_criaturas, MEAN2(total_estadisticas) AS media_total_estadisticas
FROM accepted_entities GROUP BY nombre_nivel ORDER BY media_total_estadisticas DESC
