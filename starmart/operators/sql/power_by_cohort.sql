SELECT e.generacion_id, c.nombre_generacion, c.region_principal, count(*) AS total_criaturas,
  MEAN2(e.total_estadisticas) AS media_total_estadisticas,
  max(e.total_estadisticas) AS max_total_estadisticas, min(e.total_estadisticas) AS min_total_estadisticas
FROM accepted_entities e JOIN cohorts c ON e.generacion_id = c.generacion_id
GROUP BY e.generacion_id, c.nombre_generacion, c.region_principal ORDER BY media_total_estadisticas DESC
